"""Jobs that write their outputs: snapshots, logs, outboxes and request tables.

Each takes the table folder and an output folder. Every write is keyed so a
rerun replaces rather than duplicates: logs and outboxes are partitioned by
run id (dynamic partition overwrite), snapshots are new versions published
after their data, and outbox rows carry a key hashed from their natural key.
Results that feed several writes are computed once and persisted for the run.
"""

from __future__ import annotations

import os
from datetime import datetime
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import analysis, blood, changes, feed_profile, integration, messaging, orders, patients, registry, scheduling
from careflow.operators import schedule_sync as sync
from careflow.operators import staging_quality as sq
from careflow.sources.sinks import VersionedTable, read_written, write_outbox, write_partitioned
from careflow.sources.tables import Tables, resolve_table, staging_feeds

AS_OF = "2025-10-01 00:00:00"


def _persist(df: DataFrame) -> DataFrame:
    # Memory and disk: a lost executor recomputes its blocks from lineage.
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def register_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> VersionedTable:
    """The register as versions under ``<out_dir>/pessoa``; the table folder is version zero."""
    return VersionedTable(spark, os.path.join(out_dir, "pessoa"), base=Tables(spark, tables_dir).pessoa)


def run_identifier_backfill(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int,
                            as_of: str = AS_OF, keys_per_page: int = 5000) -> DataFrame:
    """Backfill run: new register version, the run's log partition, its report in the e-mail outbox.

    Candidates are read from the register version before this run, so a later
    run finds nothing left to update, and rerunning a run id recomputes the
    same outcomes and replaces its log, report and version.
    """
    t = Tables(spark, tables_dir)
    snapshot = register_snapshot(spark, tables_dir, out_dir)
    version = snapshot.version_of("backfill", run_id)
    current = snapshot.current(before=version)
    result = registry.identifier_backfill(current, t.agenda_cliente, t.identificacao_registro, run_id, as_of)
    log = _persist(result.log)
    write_partitioned(log, os.path.join(out_dir, "backfill_log"), "nr_processamento")
    report = registry.backfill_report(registry.backfill_report_lines(log, current), run_id, keys_per_page)
    outbox = report.select(
        F.sha2(F.concat_ws("|", F.lit("relatorio"), "nr_processamento", "nr_pagina"), 256).alias("id_envio"),
        F.lit("email").alias("channel"), F.col("nr_processamento").alias("nr_lote"),
        F.lit("Relatório de atualização de cadastro").alias("ds_titulo"), F.col("ds_html").alias("ds_mensagem"))
    write_outbox(outbox, os.path.join(out_dir, "outbox"))
    if not log.where(F.col("id_ident_atual") == "S").isEmpty():
        snapshot.publish(result.snapshot, version, "backfill", run_id)
    log.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "backfill_log")).where(F.col("nr_processamento") == run_id)


def run_channel_fanout(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int, table: str = "pessoa",
                       title: str = "Comunicado", sender: str = "Central de Atendimento") -> DataFrame:
    """One outbox folder per channel for the run; row keys from recipient, channel and position."""
    recipients = messaging.recipient_load(resolve_table(spark, tables_dir, table), title, sender)
    rows = (messaging.channel_fanout(recipients)
            .withColumn("id_envio", messaging.outbox_key("cd_pessoa", "channel", "pos"))
            .withColumn("nr_lote", F.lit(run_id)))
    write_outbox(rows, os.path.join(out_dir, "outbox_canais"))
    return spark.read.parquet(os.path.join(out_dir, "outbox_canais")).where(F.col("nr_lote") == run_id)


def run_lookup_requests(spark: SparkSession, tables_dir: str, out_dir: str, version: int) -> DataFrame:
    """Replace the requests of every login present in the staging feed; other logins keep theirs."""
    table = VersionedTable(spark, os.path.join(out_dir, "requisicoes"))
    new = registry.lookup_requests(Tables(spark, tables_dir).tbl_agendamento_consulta)
    current = table.current(before=version)
    table.publish(new if current is None else registry.replace_login_requests(current, new), version)
    return table.current()


def run_chat_history(spark: SparkSession, tables_dir: str, out_dir: str, phone: str | None = None) -> DataFrame:
    """Overwrite the message history table as a whole."""
    path = os.path.join(out_dir, "historico_whatsapp")
    messaging.chat_history(Tables(spark, tables_dir).tbl_whatsapp_log, phone).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_rejected_brand_alerts(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int,
                              as_of: str = AS_OF) -> DataFrame:
    """Append one e-mail outbox row per alert; an event already alerted in another run is not queued again."""
    t = Tables(spark, tables_dir)
    path = os.path.join(out_dir, "outbox_alertas")
    alerts = orders.alert_outbox(orders.rejected_brand_alert(t.mat_marca_aval, t.oc_item, as_of))
    earlier = _read_other_runs(spark, path, run_id)
    if earlier is not None:
        alerts = alerts.join(earlier.select("id_envio"), "id_envio", "left_anti")
    write_partitioned(alerts.withColumn("nr_lote", F.lit(run_id)), path, "nr_lote")
    return spark.read.parquet(path)


def run_reminders(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int, as_of: str = AS_OF) -> DataFrame:
    """Append WhatsApp reminders keyed by appointment; an appointment already queued is not queued again."""
    t = Tables(spark, tables_dir)
    path = os.path.join(out_dir, "outbox_whatsapp")
    rows = (scheduling.reminder_outbox(t.agenda_cliente, t.pessoa, as_of)
            .withColumn("id_envio", messaging.outbox_key("nr_sequencia")))
    earlier = _read_other_runs(spark, path, run_id)
    if earlier is not None:
        rows = rows.join(earlier.select("id_envio"), "id_envio", "left_anti")
    write_partitioned(rows.withColumn("nr_lote", F.lit(run_id)), path, "nr_lote")
    return spark.read.parquet(path)


def _read_other_runs(spark: SparkSession, path: str, run_id: int) -> DataFrame | None:
    """Rows written by other runs, or None before the first run wrote the folder."""
    written = read_written(spark, path)
    return None if written is None else written.where(F.col("nr_lote") != run_id)


class FeedRun(NamedTuple):
    slots: DataFrame
    errors: DataFrame


def run_booking_feed(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int,
                     load_time: datetime | None = None) -> FeedRun:
    """Apply the staged feeds to the slot table and the error log, each a new version.

    The run's events are stored, and the slots that they name are rebuilt from all events stored for them. So
    the result is the same whether events arrive in one run or many, and an event that a later run
    makes applicable leaves the error log.
    """
    t = Tables(spark, tables_dir)
    stored = []
    for name, df in (("eventos_agendamento", t.tbl_agendamento_consulta), ("eventos_cancelamento", t.tbl_cancel_consulta)):
        df = df.withColumn("nr_lote", F.lit(run_id))
        write_partitioned(df, os.path.join(out_dir, name), "nr_lote")
        stored.append(read_written(spark, os.path.join(out_dir, name), df.schema))
    slot = integration.SLOT
    touched = _persist(t.tbl_agendamento_consulta.select(slot).union(t.tbl_cancel_consulta.select(slot)).distinct())
    staged, cancels = (df.drop("nr_lote").join(touched, slot, "left_semi").dropDuplicates(["nr_sequencia"]) for df in stored)
    feed = integration.apply_feed(staged, cancels, t.pessoa)
    feed = integration.SlotFeed(*[_persist(x) for x in feed])
    stamp = F.lit(load_time or datetime.now()).cast("timestamp_ntz")
    errors = integration.staging_error_log(staged, cancels, feed).withColumn("dt_atualizacao", stamp)
    tables = []
    for name, rebuilt in (("log_erro", errors), ("slots", integration.slot_state(feed))):
        table = VersionedTable(spark, os.path.join(out_dir, name))
        current = table.current(before=run_id)
        table.publish(integration.replace_slots(current, rebuilt, touched), run_id)
        tables.append(table.current())
    for x in (*feed, touched):
        x.unpersist()
    return FeedRun(slots=tables[1], errors=tables[0])


def run_cleanse_and_route(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int) -> DataFrame:
    """Loaded rows to the target, unusable rows to the error log, both under the run id."""
    t = Tables(spark, tables_dir)
    routed = _persist(changes.cleanse_and_route(t.pessoa_alteracao, t.pessoa).withColumn("nr_lote", F.lit(run_id)))
    write_partitioned(routed.where(F.col("ie_destino") == "carga"), os.path.join(out_dir, "carga_contatos"), "nr_lote")
    write_partitioned(routed.where(F.col("ie_destino") == "erro"), os.path.join(out_dir, "log_erro_contatos"), "nr_lote")
    routed.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "carga_contatos"))


def run_death_registrations(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int) -> DataFrame:
    """Accepted death dates update the register (new version); one follow-up row per accepted event."""
    t = Tables(spark, tables_dir)
    decisions = _persist(changes.death_registration_guard(t.pessoa_alteracao, t.atendimento))
    write_partitioned(changes.death_followups(decisions).withColumn("nr_lote", F.lit(run_id)),
                      os.path.join(out_dir, "acoes_obito"), "nr_lote")
    snapshot = register_snapshot(spark, tables_dir, out_dir)
    version = snapshot.version_of("death registration", run_id)
    current = snapshot.current(before=version)
    accepted = (decisions.where(F.col("ie_aceito") == "S")
                .groupBy("cd_pessoa").agg(F.max(F.struct("nr_seq_alteracao", "dt_obito"))["dt_obito"].alias("_obito")))
    updated = (current.join(accepted, "cd_pessoa", "left")
               .withColumn("dt_obito", F.coalesce("_obito", "dt_obito")).select(*current.columns))
    snapshot.publish(updated, version, "death registration", run_id)
    decisions.unpersist()
    return decisions


def run_patient_change_merge(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int) -> DataFrame:
    """Merge the change feed into a new register version, on top of what other jobs have written to it.

    Merging the same feed again changes nothing.
    """
    t = Tables(spark, tables_dir)
    snapshot = register_snapshot(spark, tables_dir, out_dir)
    version = snapshot.version_of("change merge", run_id)
    snapshot.publish(changes.merge_changes(snapshot.current(before=version), t.pessoa_alteracao), version, "change merge", run_id)
    return snapshot.current()


def run_staging_validation(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int) -> DataFrame:
    """Violations, clean rows and quarantined rows of the booking staging table, under the run id."""
    staging = Tables(spark, tables_dir).tbl_agendamento_consulta
    violations = _persist(sq.staging_schema_validation(staging))
    clean, quarantined = sq.quarantine(staging, violations)
    for name, df in (("violacoes", violations), ("staging_limpo", clean), ("quarentena", quarantined)):
        write_partitioned(df.withColumn("nr_lote", F.lit(run_id)), os.path.join(out_dir, name), "nr_lote")
    violations.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "violacoes"))


def run_staging_key_guard(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int, as_of: str = AS_OF) -> DataFrame:
    """Write each feed's accepted rows once, with a load time, and all rows of conflicting keys to its quarantine."""
    for name, rows in staging_feeds(spark, tables_dir).items():
        for kind, part in zip(("aceitas", "quarentena_chave"), sq.split_by_key(rows, as_of)):
            write_partitioned(part.withColumn("nr_lote", F.lit(run_id)), os.path.join(out_dir, kind, name), "nr_lote")
    return sq.staging_key_guard(staging_feeds(spark, tables_dir), as_of)


def run_brand_status_history(spark: SparkSession, tables_dir: str, out_dir: str, version: int) -> DataFrame:
    """Merge the evaluation events into the history table (a new version): touched
    pairs get their open interval closed and the new intervals added."""
    table = VersionedTable(spark, os.path.join(out_dir, "historico_marca"))
    events = Tables(spark, tables_dir).mat_marca_aval
    current = table.current(before=version)
    merged = (orders.brand_status_history(events) if current is None
              else orders.merge_status_history(current, events))
    table.publish(merged, version)
    return table.current()


def run_transform_load(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int) -> DataFrame:
    """Load the staged blood components and log every input row, under the run id."""
    result = blood.transform_load_log(Tables(spark, tables_dir).tbl_hemocomponente)
    for name, rows in (("hemocomponentes", result.loaded), ("log_hemocomponentes", result.log)):
        write_partitioned(rows.withColumn("nr_processamento", F.lit(run_id)), os.path.join(out_dir, name), "nr_processamento")
    return spark.read.parquet(os.path.join(out_dir, "log_hemocomponentes"))


def run_patient_merge(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int) -> DataFrame:
    """Merge patients registered more than once: a new register version, the cross-reference from every key to the one kept, and the
    stays and appointments under the kept keys. A run again starts from the register that it started from."""
    t = Tables(spark, tables_dir)
    snapshot = register_snapshot(spark, tables_dir, out_dir)
    version = snapshot.version_of("patient merge", run_id)
    current = snapshot.current(before=version)
    merge = patients.merge_duplicates(current)
    path = os.path.join(out_dir, "de_para_pessoa")
    write_partitioned(merge.crossref.withColumn("nr_processamento", F.lit(run_id)), path, "nr_processamento")
    crossref = spark.read.parquet(path).where(F.col("nr_processamento") == run_id).drop("nr_processamento")
    for name, rows in (("atendimento", t.atendimento), ("agenda_cliente", t.agenda_cliente)):
        table = VersionedTable(spark, os.path.join(out_dir, name), base=rows)
        own = table.version_of("patient merge", run_id)
        table.publish(patients.repointed(table.current(before=own), crossref), own, "patient merge", run_id)
    snapshot.publish(patients.merged_register(current, merge), version, "patient merge", run_id)
    return snapshot.current()


def run_schedule_sync(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int, as_of: str = AS_OF) -> DataFrame:
    """Apply the staged feed to the schedule: a new version of it, and of the staged bookings with the keys of added appointments.

    Returns the actions. Keys written by earlier runs are kept for bookings that are still staged, so that the next run finds nothing left to do.
    """
    t = Tables(spark, tables_dir)
    schedule = VersionedTable(spark, os.path.join(out_dir, "agenda_cliente"), base=t.agenda_cliente)
    bookings = VersionedTable(spark, os.path.join(out_dir, "tbl_agendamento_consulta"), base=t.tbl_agendamento_consulta)
    versions = [table.version_of("schedule sync", run_id) for table in (schedule, bookings)]
    agenda, earlier = (table.current(before=v) for table, v in zip((schedule, bookings), versions))
    staged = sync.with_keys(t.tbl_agendamento_consulta, earlier.select("nr_sequencia", F.col("nr_seq_agend_sis").alias("_chave")))
    feed = integration.apply_feed(staged, t.tbl_cancel_consulta, t.pessoa, "nr_seq_agend_sis")
    path = os.path.join(out_dir, "acoes_agenda")
    write_partitioned(sync.schedule_sync(feed, agenda, as_of).withColumn("nr_processamento", F.lit(run_id)), path, "nr_processamento")
    actions = spark.read.parquet(path).where(F.col("nr_processamento") == run_id).drop("nr_processamento")
    synced = sync.apply_actions(actions, feed, agenda, staged)
    bookings.publish(synced.staging, versions[1], "schedule sync", run_id)
    schedule.publish(synced.agenda, versions[0], "schedule sync", run_id)
    return actions


def run_staging_feed_profile(spark: SparkSession, tables_dir: str, out_dir: str, day: str) -> DataFrame:
    """Store one day's figures of the booking feed (``day`` as yyyy-MM-dd) and profile all stored days; older rows are not read again."""
    path = os.path.join(out_dir, "perfil_diario")
    start = F.lit(day).cast("timestamp_ntz")
    rows = Tables(spark, tables_dir).tbl_agendamento_consulta.where((F.col("dt_atualizacao") >= start) & (F.col("dt_atualizacao") < F.timestamp_add("DAY", F.lit(1), start)))
    write_partitioned(feed_profile.daily_figures(rows), path, "dt_dia")
    return feed_profile.feed_profile(spark.read.parquet(path))


def run_discharge_forecast(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int, as_of: str = AS_OF) -> DataFrame:
    """Write each clinic's curve of patients still in hospital, under the run id, and return the forecast."""
    stays = Tables(spark, tables_dir).atendimento
    write_partitioned(analysis.stay_survival(stays, as_of).withColumn("nr_processamento", F.lit(run_id)), os.path.join(out_dir, "curva_permanencia"), "nr_processamento")
    return analysis.discharge_forecast(stays, as_of)
