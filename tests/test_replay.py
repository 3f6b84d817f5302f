"""Writers and streams run again, in halves, in any order and with nothing to do. Feeds are cut from the tables."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from careflow.functions.dates import parse_date
from careflow.operators import  staging_quality
from careflow.plans import jobs, runs
from careflow.sources.tables import read_table

BOOKINGS, CANCELS = "tbl_agendamento_consulta", "tbl_cancel_consulta"


def rows(df, drop=()):
    return sorted(map(str, df.select(*sorted(set(df.columns) - set(drop))).collect()))


def cut(source, target, name, start=0.0, stop=1.0):
    """Write a share of a table's rows as the table of a new folder."""
    os.makedirs(target, exist_ok=True)
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    a, b = int(start * table.num_rows), int(stop * table.num_rows)
    pq.write_table(table.slice(a, b - a), os.path.join(target, f"{name}.parquet"))


def without_last_commit(folder, copy):
    """The state after a stop between a batch's output and the checkpoint's commit."""
    commits = os.path.join(folder, "_checkpoint", "commits")
    last = max((x for x in os.listdir(commits) if x.isdigit()), key=int)
    shutil.copytree(folder, copy, ignore=lambda d, names: [n for n in names if d == commits and n.strip(".").startswith(last)])


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_booking_feed_in_halves_equals_the_whole(spark, sf0001, tmp_path, order):
    for k, half in enumerate(order, 1):
        folder = str(tmp_path / f"half{half}")
        cut(sf0001, folder, BOOKINGS, half / 2, half / 2 + 0.5)
        cut(sf0001, folder, CANCELS, half / 2, half / 2 + 0.5)
        cut(sf0001, folder, "pessoa")
        done = runs.run_booking_feed(spark, folder, str(tmp_path / "out"), run_id=k)
    assert rows(done.slots) == rows(jobs.slot_state_rebuild(spark, sf0001))
    assert rows(done.errors, ["dt_atualizacao"]) == rows(jobs.staging_error_log(spark, sf0001))


def test_requests_and_alerts_run_again(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = rows(runs.run_lookup_requests(spark, sf0001, out, version=1))
    assert rows(runs.run_lookup_requests(spark, sf0001, out, version=1)) == first
    first = rows(runs.run_rejected_brand_alerts(spark, sf0001, out, run_id=1))
    assert rows(runs.run_rejected_brand_alerts(spark, sf0001, out, run_id=2)) == first


def test_register_writers_keep_each_others_updates(spark, sf001, tmp_path):
    out = str(tmp_path)
    runs.run_identifier_backfill(spark, sf001, out, run_id=1)
    snapshot = runs.register_snapshot(spark, sf001, out)
    known = {r.cd_pessoa: r.identificador_dw for r in snapshot.current().where("identificador_dw > 0").collect()}
    runs.run_death_registrations(spark, sf001, out, run_id=1)
    merged = {r.cd_pessoa: r.identificador_dw for r in runs.run_patient_change_merge(spark, sf001, out, run_id=1).collect()}
    assert snapshot.current_version() == 3
    deleted = {r.cd_pessoa for r in read_table(spark, sf001, "pessoa_alteracao").where("ie_operacao = 'D'").collect()}
    assert all(merged.get(p) == i for p, i in known.items() if p not in deleted)


def test_a_long_chain_of_clients_is_one_cluster(spark):
    cards = [(i, i // 2) for i in range(1, 1000)] + [(i, (i + 1) // 2 + 10_000) for i in range(1, 1000)]
    staging = spark.createDataFrame([(c, None, n) for c, n in cards], "cd_cliente long, cpf string, nr_cns long")
    got = staging_quality.patient_identity_clusters(staging).select("nr_cluster", "qt_membros").distinct().collect()
    assert [tuple(r) for r in got] == [(1, 999)]
