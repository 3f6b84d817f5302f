"""Staged bookings, transfers and cancellations carried over into the hospital's own schedule."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.operators.integration import BOOKING_INGEST_SQL, SLOT, SLOT_STATE_REBUILD_SQL, SlotFeed, last_valid_booking, slot_state
from careflow.operators.scheduling import STATUS_CASE, derived_status

AS_OF = "2025-10-01 00:00:00"


def schedule_sync(feed: SlotFeed, agenda: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """What each slot of the feed asks of the schedule: ``incluir``, ``cancelar``, ``alterar`` or nothing.

    ``feed`` carries nr_seq_agend_sis, the appointment of a booking. Where slots share an appointment, the one with the
    latest event decides and the others are a conflict. Appointments that took place, were missed or cancelled stay as they are.
    """
    booked = last_valid_booking(feed, "nr_seq_agend_sis").select("_slot", "b.nr_seq_agend_sis")
    slots = slot_state(feed, dated=True).join(booked, F.equal_null(SLOT, "_slot")).drop("_slot")
    event = F.struct("dt_ultimo", "nr_seq_ultimo", SLOT)
    latest = slots.where("nr_seq_agend_sis is not null").groupBy(F.col("nr_seq_agend_sis").alias("_agenda")).agg(F.max(event).alias("_decide"))
    appointments = (agenda.select(F.col("nr_sequencia").alias("_agenda"), derived_status(as_of).alias("_status"), F.col("dt_agenda").alias("_quando"),
                                  F.col("cd_pessoa").alias("_quem")).join(latest, "_agenda"))
    same = F.equal_null("dt_agenda", "_quando") & F.equal_null("cd_pessoa", "_quem")
    action = (F.when(F.col("_agenda").isNull(), F.when(F.col("ie_situacao") == "agendado", "incluir").otherwise("nenhuma"))
              .when(event < F.col("_decide"), "conflito").when(F.col("_status") != "Agendado", "encerrado")
              .when(F.col("ie_situacao") == "cancelado", "cancelar").when(~same, "alterar").otherwise("nenhuma"))
    return (slots.join(appointments, F.col("nr_seq_agend_sis") == F.col("_agenda"), "left")
            .select(SLOT, "nr_seq_agend_sis", action.alias("ie_acao"), "dt_agenda", "cd_pessoa"))


class SyncedTables(NamedTuple):
    agenda: DataFrame    # the schedule with the actions applied
    staging: DataFrame   # the staged bookings with the keys of the added appointments


def apply_actions(actions: DataFrame, feed: SlotFeed, agenda: DataFrame, staging: DataFrame) -> SyncedTables:
    """Add, change and cancel appointments; others stay as they are.

    An added appointment's key lies above all others by its slot's number, so keys are unique without numbering
    the rows in one task. The key goes to the slot's last valid booking, where the next run finds it.
    """
    top = agenda.agg(F.coalesce(F.max("nr_sequencia"), F.lit(0))).first()[0]
    low = actions.agg(F.coalesce(F.min(SLOT), F.lit(0))).first()[0]
    added = actions.where(F.col("ie_acao") == "incluir").select(
        SLOT, (F.col(SLOT) - low + top + 1).alias("nr_sequencia"), "cd_pessoa", "dt_agenda", F.lit("N").alias("ie_status_agenda"),
        F.array().cast("array<timestamp_ntz>").alias("dt_chegadas"))
    changed = actions.where(F.col("ie_acao").isin("alterar", "cancelar")).select(
        F.col("nr_seq_agend_sis").alias("nr_sequencia"), "ie_acao", F.col("dt_agenda").alias("_quando"), F.col("cd_pessoa").alias("_quem"))
    new = {"dt_agenda": F.when(F.col("ie_acao") == "alterar", F.col("_quando")).otherwise(F.col("dt_agenda")),
           "cd_pessoa": F.when(F.col("ie_acao") == "alterar", F.col("_quem")).otherwise(F.col("cd_pessoa")),
           "ie_status_agenda": F.when(F.col("ie_acao") == "cancelar", "C").otherwise(F.col("ie_status_agenda"))}
    kept = agenda.join(changed, "nr_sequencia", "left").select(*(new.get(c, F.col(c)).alias(c) for c in agenda.columns))
    booking = last_valid_booking(feed).select(F.col("_slot").alias(SLOT), "b.nr_sequencia")
    keys = added.select(SLOT, F.col("nr_sequencia").alias("_chave")).join(booking, SLOT).select("nr_sequencia", "_chave")
    return SyncedTables(kept.unionByName(added.drop(SLOT), allowMissingColumns=True), with_keys(staging, keys))


def with_keys(staging: DataFrame, keys: DataFrame) -> DataFrame:
    """``staging`` with the appointment keys in ``keys`` (``nr_sequencia``, ``_chave``)."""
    key = F.coalesce("_chave", "nr_seq_agend_sis").alias("nr_seq_agend_sis")
    return staging.join(keys, "nr_sequencia", "left").select(*(key if c == "nr_seq_agend_sis" else c for c in staging.columns))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the job returns.

_BY_STATUS = STATUS_CASE.replace("dt_agenda", "a.dt_agenda")

SCHEDULE_SYNC_SQL = f"""WITH st AS ({SLOT_STATE_REBUILD_SQL}), bk AS ({BOOKING_INGEST_SQL}),
  l AS (SELECT s.id_age_consulta_hor AS slot, arg_max(s, (s.dt_atualizacao, s.nr_sequencia)).nr_seq_agend_sis AS ag
        FROM bk JOIN tbl_agendamento_consulta s USING (nr_sequencia) WHERE bk.ie_valido = 'S' GROUP BY 1),
  times AS (SELECT id_age_consulta_hor AS slot, nr_sequencia, dt_atualizacao FROM tbl_agendamento_consulta
            UNION ALL SELECT id_age_consulta_hor, nr_sequencia, dt_atualizacao FROM tbl_cancel_consulta),
  x AS (SELECT st.*, l.ag, (SELECT max(t.dt_atualizacao) FROM times t WHERE t.slot = st.id_age_consulta_hor AND t.nr_sequencia = st.nr_seq_ultimo) AS em
        FROM st JOIN l ON l.slot = st.id_age_consulta_hor),
  r AS (SELECT *, row_number() OVER (PARTITION BY ag ORDER BY em DESC, nr_seq_ultimo DESC, id_age_consulta_hor DESC) AS pos FROM x)
  SELECT r.id_age_consulta_hor, r.ag AS nr_seq_agend_sis,
    CASE WHEN a.nr_sequencia IS NULL THEN CASE WHEN ie_situacao = 'agendado' THEN 'incluir' ELSE 'nenhuma' END
      WHEN pos > 1 THEN 'conflito' WHEN {_BY_STATUS} <> 'Agendado' THEN 'encerrado' WHEN ie_situacao = 'cancelado' THEN 'cancelar'
      WHEN a.dt_agenda IS DISTINCT FROM r.dt_agenda OR a.cd_pessoa IS DISTINCT FROM r.cd_pessoa THEN 'alterar' ELSE 'nenhuma' END AS ie_acao,
    r.dt_agenda, r.cd_pessoa
  FROM r LEFT JOIN agenda_cliente a ON a.nr_sequencia = r.ag"""
