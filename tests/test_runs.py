"""Jobs that write: reruns replace instead of duplicating, snapshots are new versions,
and a second backfill run finds nothing left to update."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from careflow.plans import jobs, runs


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="careflow-runs-")


def test_backfill_rerun_replaces_and_second_run_finds_nothing(spark, sf001, out):
    first = runs.run_identifier_backfill(spark, sf001, out, run_id=7).count()
    again = runs.run_identifier_backfill(spark, sf001, out, run_id=7)
    assert again.count() == first == jobs.identifier_backfill(spark, sf001, run_id=7).count()
    updated = again.where(F.col("id_ident_atual") == "S").count()
    assert updated > 0
    second = runs.run_identifier_backfill(spark, sf001, out, run_id=8)
    assert second.where(F.col("id_ident_atual") == "S").count() == 0
    assert second.count() == first - updated
    log = spark.read.parquet(os.path.join(out, "backfill_log"))
    assert log.count() == first + second.count()
    snapshot = runs.register_snapshot(spark, sf001, out).current()
    assert snapshot.count() == spark.read.parquet(os.path.join(sf001, "pessoa.parquet")).count()


def test_outbox_rerun_keeps_keys(spark, sf001, out):
    a = runs.run_channel_fanout(spark, sf001, out, run_id=1).select("id_envio").collect()
    b = runs.run_channel_fanout(spark, sf001, out, run_id=1).select("id_envio").collect()
    assert sorted(a) == sorted(b)
    assert spark.read.parquet(os.path.join(out, "outbox_canais")).count() == len(a)


def test_reminders_are_not_queued_twice(spark, sf001, out):
    first = runs.run_reminders(spark, sf001, out, run_id=1).count()
    total = runs.run_reminders(spark, sf001, out, run_id=2).count()
    assert first > 0 and total == first


def test_lookup_requests_replace_per_login(spark, sf001, out):
    v1 = runs.run_lookup_requests(spark, sf001, out, version=1).count()
    v2 = runs.run_lookup_requests(spark, sf001, out, version=2).count()
    assert v1 == v2 == jobs.lookup_requests(spark, sf001).count()


def test_booking_feed_accounts_for_every_event(spark, sf001, out):
    result = runs.run_booking_feed(spark, sf001, out, run_id=1, load_time=dt.datetime(2026, 1, 1))
    assert result.slots.count() == jobs.slot_state_rebuild(spark, sf001).count()
    ingest = jobs.booking_ingest(spark, sf001)
    logged = result.errors.where(F.col("ds_trigger") == "agendamento").count()
    assert ingest.where(F.col("ie_valido") == "S").count() + logged == ingest.count()
    n_errors = result.errors.count()
    runs.run_booking_feed(spark, sf001, out, run_id=1, load_time=dt.datetime(2026, 1, 1))
    assert spark.read.parquet(os.path.join(out, "log_erro")).count() == n_errors


def test_change_merge_replay_changes_nothing(spark, sf001, out):
    a = runs.run_patient_change_merge(spark, sf001, out, run_id=1).collect()
    b = runs.run_patient_change_merge(spark, sf001, out, run_id=2).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_other_writers_run(spark, sf001, out):
    assert runs.run_chat_history(spark, sf001, out).count() == jobs.chat_history(spark, sf001).count()
    assert runs.run_rejected_brand_alerts(spark, sf001, out, run_id=1).count() == \
        jobs.rejected_brand_alert(spark, sf001).count()
    loaded = runs.run_cleanse_and_route(spark, sf001, out, run_id=1).count()
    errors = spark.read.parquet(os.path.join(out, "log_erro_contatos")).count()
    assert loaded + errors == jobs.cleanse_and_route(spark, sf001).count()
    decisions = runs.run_death_registrations(spark, sf001, out, run_id=1)
    follow = spark.read.parquet(os.path.join(out, "acoes_obito")).count()
    assert follow == decisions.where(F.col("ie_aceito") == "S").count()
    violations = runs.run_staging_validation(spark, sf001, out, run_id=1)
    clean = spark.read.parquet(os.path.join(out, "staging_limpo")).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarentena")).count()
    assert clean + quarantined == spark.read.parquet(os.path.join(sf001, "tbl_agendamento_consulta.parquet")).count()
    assert violations.select("nr_sequencia").distinct().count() == quarantined
    assert runs.run_brand_status_history(spark, sf001, out, version=1).count() == \
        jobs.brand_status_history(spark, sf001).count()
    log = runs.run_transform_load(spark, sf001, out, run_id=1)
    loaded = spark.read.parquet(os.path.join(out, "hemocomponentes"))
    assert log.where("ie_tipo = 'S'").count() == loaded.count() > 0
    assert log.count() == spark.read.parquet(os.path.join(sf001, "tbl_hemocomponente.parquet")).count()


def test_key_guard_loads_each_accepted_row_once(spark, sf001, out):
    keys = runs.run_staging_key_guard(spark, sf001, out, run_id=1)
    for name in ("agendamento", "hemocomponente"):
        own = keys.where(F.col("ds_origem") == name)
        loaded = spark.read.parquet(os.path.join(out, "aceitas", name))
        assert loaded.count() == own.where("ie_situacao = 'aceita'").count() and loaded.where("dt_atualizacao is null").isEmpty()
    held = spark.read.parquet(os.path.join(out, "quarentena_chave", "hemocomponente")).count()
    assert held == own.where("ie_situacao = 'quarentena'").agg(F.sum("qt_linhas")).first()[0] > 0
