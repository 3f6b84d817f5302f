"""Booking-feed integration: staged bookings (``tp_evento`` A), transfers (T)
and cancellations (C) from an outside scheduling API, typed, matched to
patients and applied to slots, with every unapplied event logged.

Events of a slot apply in (``dt_atualizacao``, ``nr_sequencia``) order. The
state a slot is in before an event is a latest-earlier-event lookup
(``latest_before``), split by day so that no slot's history needs one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.dates import parse_date_time
from careflow.functions.ordering import day_bucket, latest_before
from careflow.operators.scheduling import STATUS_CASE, derived_status

PHASE_BAD_DATE = "data invalida"
PHASE_NO_PATIENT = "cliente nao encontrado"
REASON_NO_BOOKING = "sem agendamento valido"
REASON_ALREADY_CANCELLED = "ja cancelado"
SLOT = "id_age_consulta_hor"


def unique_client_match(persons: DataFrame) -> DataFrame:
    """``nr_cliente`` -> ``cd_pessoa`` for client numbers held by exactly one patient."""
    return (persons.where(F.col("nr_cliente").isNotNull())
            .groupBy(F.col("nr_cliente").alias("cd_cliente"))
            .agg(F.count(F.lit(1)).alias("_n"), F.max("cd_pessoa").alias("_p"))
            .select("cd_cliente", F.when(F.col("_n") == 1, F.col("_p")).alias("cd_pessoa")))


def booking_ingest(staging: DataFrame, persons: DataFrame, *carried: str) -> DataFrame:
    """Every staged booking typed and matched; ``ie_valido`` S loads, N goes to the error log.

    ``carried`` names further staged columns to keep.
    """
    when_ts = parse_date_time("dt_agenda", "hr_ini")
    bookings = staging.where(F.col("tp_evento") == "A").select(
        "nr_sequencia", SLOT, "cd_cliente", when_ts.alias("dt_agenda_ts"), "dt_atualizacao", *carried)
    j = bookings.join(unique_client_match(persons), "cd_cliente", "left")
    phase = (F.when(F.col("dt_agenda_ts").isNull(), PHASE_BAD_DATE)
             .when(F.col("cd_pessoa").isNull(), PHASE_NO_PATIENT))
    return j.select("nr_sequencia", SLOT, "cd_cliente", "cd_pessoa", "dt_agenda_ts",
                    F.when(phase.isNull(), "S").otherwise("N").alias("ie_valido"), phase.alias("ds_fase"),
                    "dt_atualizacao", *carried)


def _order() -> list[Column]:
    return [F.col("dt_atualizacao"), F.col("nr_sequencia"), F.col("_kind")]


def slot_events(bookings: DataFrame, cancels: DataFrame, staging: DataFrame | None = None) -> DataFrame:
    """Valid bookings (B), cancellations (C) and, given ``staging``, transfers (T) of every
    slot, each with the kind of the slot's latest earlier B-or-C event and whether a
    valid booking came earlier.

    That one lookup decides both rules: a cancellation applies when the latest
    earlier B-or-C event is a booking, and a transfer applies (with a valid new
    time) in the same case. For transfers it does not matter that unapplied
    cancellations are counted: one only follows an applied cancellation or no
    booking at all, and either way the slot is not booked.
    """
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_id = F.lit(None).cast("bigint")
    b = bookings.where(F.col("ie_valido") == "S").select(
        "nr_sequencia", SLOT, "dt_atualizacao", F.lit("B").alias("_kind"), F.col("dt_agenda_ts").alias("_t"),
        "cd_pessoa")
    c = cancels.where(F.col("tp_evento") == "C").select(
        "nr_sequencia", SLOT, "dt_atualizacao", F.lit("C").alias("_kind"), none_ts.alias("_t"), none_id.alias("cd_pessoa"))
    ev = b.unionByName(c)
    if staging is not None:
        ev = ev.unionByName(staging.where(F.col("tp_evento") == "T").select(
            "nr_sequencia", SLOT, "dt_atualizacao", F.lit("T").alias("_kind"),
            parse_date_time("dt_agenda", "hr_ini").alias("_t"), none_id.alias("cd_pessoa")))
    ev = latest_before(ev, [SLOT], day_bucket("dt_atualizacao"), _order(),
                       {"_prev_bc": F.when(F.col("_kind") != "T", F.col("_kind")), "_had_booking": F.when(F.col("_kind") == "B", F.lit(True))})
    return ev.withColumn("_had_booking", F.coalesce("_had_booking", F.lit(False)))


def _cancel_results(ev: DataFrame) -> DataFrame:
    applied = F.coalesce(F.col("_prev_bc") == "B", F.lit(False))
    return (ev.where(F.col("_kind") == "C")
            .select("nr_sequencia", SLOT, F.when(applied, "S").otherwise("N").alias("ie_aplicado"),
                    F.when(applied, None).when(F.col("_had_booking"), REASON_ALREADY_CANCELLED)
                    .otherwise(REASON_NO_BOOKING).alias("ds_motivo"),
                    "dt_atualizacao"))


def _transfer_results(ev: DataFrame) -> DataFrame:
    ok_time = F.col("_t").isNotNull()
    applied = ok_time & F.coalesce(F.col("_prev_bc") == "B", F.lit(False))
    return (ev.where(F.col("_kind") == "T")
            .select("nr_sequencia", SLOT, F.col("_t").alias("dt_agenda_nova"),
                    F.when(applied, "S").otherwise("N").alias("ie_aplicado"),
                    F.when(~ok_time, PHASE_BAD_DATE).when(~applied, REASON_NO_BOOKING).alias("ds_motivo"),
                    "dt_atualizacao"))


def cancel_apply(bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Cancellations applied to slots.

    A cancellation applies when the slot's latest earlier booking-or-cancellation
    event is a valid booking; after an applied cancellation, further ones are
    'ja cancelado' until the slot is booked again.
    """
    return _cancel_results(slot_events(bookings, cancels))


def transfer_apply(staging: DataFrame, bookings: DataFrame, cancels: DataFrame) -> DataFrame:
    """Transfers applied to slots: valid when the new time parses and the slot is booked."""
    return _transfer_results(slot_events(bookings, cancels, staging))


class SlotFeed(NamedTuple):
    bookings: DataFrame   # booking_ingest result
    cancels: DataFrame    # cancel_apply result
    transfers: DataFrame  # transfer_apply result
    events: DataFrame     # every B, C and T event of the slots with its ``_applied`` flag


def _applied() -> Column:
    booked_before = F.coalesce(F.col("_prev_bc") == "B", F.lit(False))
    kind = F.col("_kind")
    return ((kind == "B") | ((kind == "C") & booked_before)
            | ((kind == "T") & F.col("_t").isNotNull() & booked_before))


def apply_feed(staging: DataFrame, cancels: DataFrame, persons: DataFrame, *carried: str) -> SlotFeed:
    """Type the bookings (with their ``carried`` columns), then decide every cancellation and transfer from one ordered lookup."""
    bookings = booking_ingest(staging, persons, *carried)
    ev = slot_events(bookings, cancels, staging).withColumn("_applied", _applied())
    return SlotFeed(bookings, _cancel_results(ev), _transfer_results(ev), ev)


def slot_state(feed: SlotFeed, dated: bool = False) -> DataFrame:
    """Current state of every slot with an applied event: the last applied event decides.

    One aggregation over the applied events, with only per-slot maxima of
    (time, sequence, …) structs, so it combines map-side and a slot with many
    events costs nothing extra. ``dated`` adds the time of that event, ``dt_ultimo``.
    """
    ev = feed.events.where(F.col("_applied"))
    key = lambda *extra: F.struct(F.col("dt_atualizacao").alias("a"), F.col("nr_sequencia").alias("s"), *extra)
    agg = ev.groupBy(SLOT).agg(
        F.max(key(F.col("_kind").alias("k"))).alias("_last"),
        F.max(F.when(F.col("_kind") != "C", key(F.col("_t").alias("t")))).alias("_last_time"),
        F.max(F.when(F.col("_kind") == "B", key(F.col("cd_pessoa").alias("p")))).alias("_last_booking"))
    return agg.select(SLOT, F.when(F.col("_last.k") == "C", "cancelado").otherwise("agendado").alias("ie_situacao"),
                      F.col("_last_time.t").alias("dt_agenda"), F.col("_last_booking.p").alias("cd_pessoa"),
                      F.col("_last.s").alias("nr_seq_ultimo"), *([F.col("_last.a").alias("dt_ultimo")] if dated else []))


EVENT_NAMES = {"B": "agendamento", "C": "cancelamento", "T": "transferencia"}


def slot_event_timeline(feed: SlotFeed) -> DataFrame:
    """Every valid booking, cancellation and transfer of each slot in applied order, whether
    it applied, and the slot's state right after it: an audit of how a slot got its state.

    The state after an event is that of the latest applied event at or before it
    (a bucketed lookup, so a slot with a very long history is not one task).
    """
    ev = feed.events
    state = F.when(F.col("_applied"), F.when(F.col("_kind") == "C", "cancelado").otherwise("agendado"))
    ev = latest_before(ev, [SLOT], day_bucket("dt_atualizacao"), _order(), state, "ie_situacao_apos", inclusive=True)
    name = F.element_at(F.create_map(*[F.lit(x) for kv in EVENT_NAMES.items() for x in kv]), F.col("_kind"))
    return ev.select(SLOT, "nr_sequencia", "dt_atualizacao", name.alias("ds_evento"),
                     F.when(F.col("_applied"), "S").otherwise("N").alias("ie_aplicado"), "ie_situacao_apos")


def staging_error_log(staging: DataFrame, cancels: DataFrame, feed: SlotFeed) -> DataFrame:
    """Every staged event that could not be applied, with its phase and note.

    Unapplied cancellations and transfers come from one pass over the feed's
    events; all errors meet their staged row in one join against both staging
    tables (keyed by source table and sequence number).
    """
    text_cols = ["dt_agenda", "hr_ini", "nm_cliente", "dt_nasc"]
    none = F.lit(None).cast("string")
    sources = (staging.select(F.lit("A").alias("_src"), "nr_sequencia", "cd_cliente", *text_cols)
               .unionByName(cancels.select(F.lit("C").alias("_src"), "nr_sequencia", "cd_cliente",
                                           *[none.alias(c) for c in text_cols])))
    bad_bookings = (feed.bookings.where(F.col("ie_valido") == "N")
                    .select(F.lit("A").alias("_src"), "nr_sequencia", F.lit("agendamento").alias("ds_trigger"),
                            F.col("ds_fase"), SLOT))
    kind = F.col("_kind")
    phase = (F.when(kind == "C", F.when(F.col("_had_booking"), REASON_ALREADY_CANCELLED).otherwise(REASON_NO_BOOKING))
             .when(F.col("_t").isNull(), PHASE_BAD_DATE).otherwise(REASON_NO_BOOKING))
    unapplied = (feed.events.where(kind.isin("C", "T") & ~F.col("_applied"))
                 .select(F.when(kind == "C", "C").otherwise("A").alias("_src"), "nr_sequencia",
                         F.when(kind == "C", "cancelamento").otherwise("transferencia").alias("ds_trigger"),
                         phase.alias("ds_fase"), SLOT))
    return (bad_bookings.unionByName(unapplied).join(sources, ["_src", "nr_sequencia"], "left")
            .withColumn("ds_observacao", F.concat(F.lit("nr_sequencia "), F.col("nr_sequencia").cast("string")))
            .select("nr_sequencia", "ds_trigger", "ds_fase", SLOT, "cd_cliente", *text_cols, "ds_observacao"))


def replace_slots(current: DataFrame | None, rebuilt: DataFrame, touched: DataFrame) -> DataFrame:
    """``current`` with the rows of the ``touched`` slots replaced by the ``rebuilt`` ones."""
    return rebuilt if current is None else current.join(touched, SLOT, "left_anti").unionByName(rebuilt)


def cancellation_reasons(cancels: DataFrame, cancel_results: DataFrame) -> DataFrame:
    """Applied cancellations per executing unit and reason code."""
    return (cancel_results.where(F.col("ie_aplicado") == "S").select("nr_sequencia")
            .join(cancels.select("nr_sequencia", "cd_unidade_executante", "id_motivo"), "nr_sequencia")
            .groupBy("cd_unidade_executante", "id_motivo").agg(F.count(F.lit(1)).alias("qt_cancelamentos")))


def valid_bookings(staging: DataFrame, persons: DataFrame) -> DataFrame:
    """Valid typed bookings with their unit, specialty and professional."""
    return booking_ingest(staging, persons, "cd_unidade_executante", "id_especialidade", "id_profissional").where(F.col("ie_valido") == "S")


def last_valid_booking(feed: SlotFeed, *carried: str) -> DataFrame:
    """``(_slot, b)``: of each slot, the last valid booking's time, sequence number and ``carried`` columns."""
    return feed.bookings.where(F.col("ie_valido") == "S").groupBy(F.col(SLOT).alias("_slot")).agg(
        F.max(F.struct("dt_atualizacao", "nr_sequencia", *carried)).alias("b"))


def referral_outcomes(feed: SlotFeed, agenda: DataFrame, as_of: str) -> DataFrame:
    """What became of the slots booked from outside, per executing unit and specialty of each slot's last valid booking.

    ``feed`` carries cd_unidade_executante, id_especialidade and nr_seq_agend_sis. A slot is cancelled, or has no
    appointment in the schedule, or counts by the appointment's status.
    """
    last = last_valid_booking(feed, "cd_unidade_executante", "id_especialidade", "nr_seq_agend_sis")
    status = agenda.select(F.col("nr_sequencia").alias("_agenda"), derived_status(as_of).alias("_status"))
    slots = (slot_state(feed).join(last, F.equal_null(SLOT, "_slot")).select("ie_situacao", "b.*")
             .join(status, F.col("nr_seq_agend_sis") == F.col("_agenda"), "left"))
    outcome = F.when(F.col("ie_situacao") == "cancelado", "cancelados").when(F.col("_agenda").isNull(), "sem_agenda").when(
        F.col("_status") == "Atendido", "atendidos").when(F.col("_status") == "Falta", "faltas").otherwise("outros")
    counts = [F.count_if(outcome == o).alias(f"qt_{o}") for o in ("cancelados", "sem_agenda", "atendidos", "faltas", "outros")]
    seen = F.col("qt_atendidos") + F.col("qt_faltas")
    return (slots.groupBy("cd_unidade_executante", "id_especialidade").agg(F.count("*").alias("qt_horarios"), *counts)
            .withColumn("taxa_atendimento", F.when(seen > 0, F.col("qt_atendidos") / seen)))


def specialty_demand_by_unit(valid: DataFrame) -> DataFrame:
    """Booked slots, events and patients per executing unit, specialty and day."""
    return (valid.groupBy("cd_unidade_executante", "id_especialidade", F.to_date("dt_agenda_ts").alias("dt_dia"))
            .agg(F.count_distinct(SLOT).alias("qt_slots"), F.count(F.lit(1)).alias("qt_eventos"),
                 F.count_distinct("cd_pessoa").alias("qt_pacientes")))


def professional_workload(valid: DataFrame) -> DataFrame:
    """Booked slots and distinct patients per professional and ISO week (Monday)."""
    return (valid.where(F.col("id_profissional").isNotNull())
            .groupBy("id_profissional", F.date_trunc("week", F.col("dt_agenda_ts").cast("timestamp"))
                     .cast("date").alias("dt_semana"))
            .agg(F.count_distinct(SLOT).alias("qt_slots"), F.count_distinct("cd_pessoa").alias("qt_pacientes")))


def booking_lead_days(valid: DataFrame) -> DataFrame:
    """How many days ahead bookings are made, per specialty."""
    lead = F.datediff(F.to_date("dt_agenda_ts"), F.to_date("dt_atualizacao"))
    return (valid.groupBy("id_especialidade")
            .agg(F.count(F.lit(1)).alias("qt_eventos"), F.avg(lead).alias("media_dias"),
                 F.min(lead).cast("bigint").alias("min_dias"), F.max(lead).cast("bigint").alias("max_dias")))


def slot_patient_conflicts(bookings: DataFrame) -> DataFrame:
    """Slots booked validly for two or more distinct patients."""
    return (bookings.where(F.col("ie_valido") == "S").groupBy(SLOT)
            .agg(F.count_distinct("cd_pessoa").alias("qt_pacientes"), F.count(F.lit(1)).alias("qt_eventos"))
            .where(F.col("qt_pacientes") >= 2))


def referral_flows(staging: DataFrame) -> DataFrame:
    """Staged bookings and distinct slots per (requesting unit, executing unit)."""
    return (staging.where(F.col("tp_evento") == "A")
            .groupBy("cd_unidade_solicitante", "cd_unidade_executante")
            .agg(F.count(F.lit(1)).alias("qt_eventos"), F.count_distinct(SLOT).alias("qt_slots")))


def distinct_patients_per_unit(staging: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Staged events and distinct patients per executing unit and month.

    By default the distinct count is exact: Spark deduplicates (unit, month,
    client) map-side and counts after one shuffle, which meets any error bound.
    HyperLogLog++ (``approximate=True``) is cheaper on huge groups but can
    merge two values of a tiny group, which breaks a relative bound there.
    """
    distinct = (F.approx_count_distinct("cd_cliente", rsd) if approximate else F.count_distinct("cd_cliente"))
    return (staging.where(F.col("cd_cliente").isNotNull())
            .groupBy("cd_unidade_executante", F.trunc(F.to_date("dt_atualizacao"), "month").alias("dt_mes"))
            .agg(F.count(F.lit(1)).alias("qt_eventos"), distinct.cast("bigint").alias("qt_clientes")))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

_TS_SQL = """CASE WHEN regexp_full_match(trim({d}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      AND regexp_full_match(trim({h}), '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND CAST(substring(trim({h}), 1, 2) AS INT) < 24 AND CAST(substring(trim({h}), 4, 2) AS INT) < 60
      AND CAST(substring(trim({h}), 7, 2) AS INT) < 60
    THEN try_strptime(trim({d}) || ' ' || trim({h}), '%d/%m/%Y %H:%M:%S') END"""

BOOKING_INGEST_SQL = f"""WITH m AS (SELECT nr_cliente, CASE WHEN count(*) = 1 THEN max(cd_pessoa) END AS cd_pessoa
                         FROM pessoa WHERE nr_cliente IS NOT NULL GROUP BY nr_cliente),
  b AS (SELECT s.nr_sequencia, s.id_age_consulta_hor, s.cd_cliente, m.cd_pessoa,
          {_TS_SQL.format(d='s.dt_agenda', h='s.hr_ini')} AS dt_agenda_ts
        FROM tbl_agendamento_consulta s LEFT JOIN m ON m.nr_cliente = s.cd_cliente WHERE s.tp_evento = 'A')
  SELECT *, CASE WHEN dt_agenda_ts IS NOT NULL AND cd_pessoa IS NOT NULL THEN 'S' ELSE 'N' END AS ie_valido,
    CASE WHEN dt_agenda_ts IS NULL THEN 'data invalida' WHEN cd_pessoa IS NULL THEN 'cliente nao encontrado' END
      AS ds_fase
  FROM b"""

_EVENTS_SQL = f"""WITH bi AS ({BOOKING_INGEST_SQL}),
  ev AS (SELECT s.id_age_consulta_hor AS slot, s.dt_atualizacao, s.nr_sequencia, 'B' AS k
         FROM tbl_agendamento_consulta s JOIN bi USING (nr_sequencia) WHERE bi.ie_valido = 'S'
         UNION ALL SELECT id_age_consulta_hor, dt_atualizacao, nr_sequencia, 'C' FROM tbl_cancel_consulta
         WHERE tp_evento = 'C'),
  seqd AS (SELECT *, lag(k) OVER (PARTITION BY slot ORDER BY dt_atualizacao, nr_sequencia, k) AS prev_k,
             count(*) FILTER (WHERE k = 'B') OVER (PARTITION BY slot ORDER BY dt_atualizacao, nr_sequencia, k
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb FROM ev),
  ca AS (SELECT nr_sequencia, slot AS id_age_consulta_hor, CASE WHEN prev_k = 'B' THEN 'S' ELSE 'N' END AS ie_aplicado,
           CASE WHEN prev_k = 'B' THEN NULL WHEN nb > 0 THEN 'ja cancelado' ELSE 'sem agendamento valido' END
             AS ds_motivo, dt_atualizacao
         FROM seqd WHERE k = 'C')"""

CANCEL_APPLY_SQL = _EVENTS_SQL + " SELECT nr_sequencia, id_age_consulta_hor, ie_aplicado, ds_motivo FROM ca"

_TRANSFERS_SQL = _EVENTS_SQL + f""",
  t AS (SELECT nr_sequencia, id_age_consulta_hor AS slot, dt_atualizacao,
          {_TS_SQL.format(d='dt_agenda', h='hr_ini')} AS nova FROM tbl_agendamento_consulta WHERE tp_evento = 'T'),
  st AS (SELECT slot, dt_atualizacao, nr_sequencia, k FROM ev WHERE k = 'B'
         UNION ALL SELECT id_age_consulta_hor, dt_atualizacao, nr_sequencia, 'C' FROM ca WHERE ie_aplicado = 'S'),
  tr AS (SELECT t.*, (SELECT arg_max(st.k, (st.dt_atualizacao, st.nr_sequencia, st.k)) FROM st
                      WHERE st.slot = t.slot AND (st.dt_atualizacao, st.nr_sequencia, st.k)
                        < (t.dt_atualizacao, t.nr_sequencia, 'T')) AS state FROM t),
  ta AS (SELECT nr_sequencia, slot AS id_age_consulta_hor, nova AS dt_agenda_nova,
           CASE WHEN nova IS NOT NULL AND state = 'B' THEN 'S' ELSE 'N' END AS ie_aplicado,
           CASE WHEN nova IS NULL THEN 'data invalida' WHEN coalesce(state, '') <> 'B' THEN 'sem agendamento valido'
             END AS ds_motivo, dt_atualizacao FROM tr)"""

TRANSFER_APPLY_SQL = _TRANSFERS_SQL + " SELECT nr_sequencia, id_age_consulta_hor, dt_agenda_nova, ie_aplicado, ds_motivo FROM ta"

SLOT_STATE_REBUILD_SQL = _TRANSFERS_SQL + """,
  ap AS (SELECT bi.id_age_consulta_hor AS slot, s.dt_atualizacao, bi.nr_sequencia, 'B' AS k, bi.dt_agenda_ts AS t,
           bi.cd_pessoa FROM bi JOIN tbl_agendamento_consulta s USING (nr_sequencia) WHERE bi.ie_valido = 'S'
         UNION ALL SELECT id_age_consulta_hor, dt_atualizacao, nr_sequencia, 'T', dt_agenda_nova, NULL FROM ta
           WHERE ie_aplicado = 'S'
         UNION ALL SELECT id_age_consulta_hor, dt_atualizacao, nr_sequencia, 'C', NULL, NULL FROM ca
           WHERE ie_aplicado = 'S')
  SELECT slot AS id_age_consulta_hor,
    CASE WHEN arg_max(k, (dt_atualizacao, nr_sequencia)) = 'C' THEN 'cancelado' ELSE 'agendado' END AS ie_situacao,
    arg_max(t, (dt_atualizacao, nr_sequencia)) FILTER (WHERE k <> 'C') AS dt_agenda,
    arg_max(cd_pessoa, (dt_atualizacao, nr_sequencia)) FILTER (WHERE k = 'B') AS cd_pessoa,
    arg_max(nr_sequencia, (dt_atualizacao, nr_sequencia)) AS nr_seq_ultimo
  FROM ap GROUP BY slot"""

STAGING_ERROR_LOG_SQL = _TRANSFERS_SQL + """,
  errs AS (SELECT nr_sequencia, 'agendamento' AS ds_trigger, ds_fase FROM bi WHERE ie_valido = 'N'
           UNION ALL SELECT nr_sequencia, 'transferencia', ds_motivo FROM ta WHERE ie_aplicado = 'N')
  SELECT e.nr_sequencia, e.ds_trigger, e.ds_fase, s.id_age_consulta_hor, s.cd_cliente, s.dt_agenda, s.hr_ini,
    s.nm_cliente, s.dt_nasc, 'nr_sequencia ' || CAST(e.nr_sequencia AS VARCHAR) AS ds_observacao
  FROM errs e JOIN tbl_agendamento_consulta s USING (nr_sequencia)
  UNION ALL
  SELECT c.nr_sequencia, 'cancelamento', ca.ds_motivo, c.id_age_consulta_hor, c.cd_cliente, NULL, NULL, NULL, NULL,
    'nr_sequencia ' || CAST(c.nr_sequencia AS VARCHAR)
  FROM ca JOIN tbl_cancel_consulta c USING (nr_sequencia) WHERE ca.ie_aplicado = 'N'"""

CANCELLATION_REASONS_SQL = _EVENTS_SQL + """ SELECT c.cd_unidade_executante, c.id_motivo, count(*) AS qt_cancelamentos
  FROM ca JOIN tbl_cancel_consulta c USING (nr_sequencia) WHERE ca.ie_aplicado = 'S' GROUP BY 1, 2"""

_VALID_SQL = f"""WITH bi AS ({BOOKING_INGEST_SQL}),
  v AS (SELECT s.*, bi.cd_pessoa AS cd_pessoa_ok, bi.dt_agenda_ts FROM bi JOIN tbl_agendamento_consulta s
        USING (nr_sequencia) WHERE bi.ie_valido = 'S')"""

REFERRAL_OUTCOMES_SQL = f"""WITH st AS (SELECT id_age_consulta_hor, ie_situacao FROM ({SLOT_STATE_REBUILD_SQL})), b AS ({BOOKING_INGEST_SQL}),
  l AS (SELECT s.id_age_consulta_hor AS slot, arg_max(s, (s.dt_atualizacao, s.nr_sequencia)) AS s
        FROM b JOIN tbl_agendamento_consulta s USING (nr_sequencia) WHERE b.ie_valido = 'S' GROUP BY 1),
  o AS (SELECT l.s.cd_unidade_executante AS cd_unidade_executante, l.s.id_especialidade AS id_especialidade,
          CASE WHEN st.ie_situacao = 'cancelado' THEN 'c' WHEN a.nr_sequencia IS NULL THEN 'n' ELSE {STATUS_CASE} END AS r
        FROM st JOIN l ON l.slot IS NOT DISTINCT FROM st.id_age_consulta_hor
        LEFT JOIN agenda_cliente a ON a.nr_sequencia = l.s.nr_seq_agend_sis)
  SELECT cd_unidade_executante, id_especialidade, count(*) AS qt_horarios, count(*) FILTER (r = 'c') AS qt_cancelados,
    count(*) FILTER (r = 'n') AS qt_sem_agenda, count(*) FILTER (r = 'Atendido') AS qt_atendidos,
    count(*) FILTER (r = 'Falta') AS qt_faltas, count(*) FILTER (r NOT IN ('c', 'n', 'Atendido', 'Falta')) AS qt_outros,
    count(*) FILTER (r = 'Atendido') / nullif(count(*) FILTER (r IN ('Atendido', 'Falta')), 0) AS taxa_atendimento
  FROM o GROUP BY 1, 2"""

SPECIALTY_DEMAND_BY_UNIT_SQL = _VALID_SQL + """ SELECT cd_unidade_executante, id_especialidade,
    CAST(dt_agenda_ts AS DATE) AS dt_dia, count(DISTINCT id_age_consulta_hor) AS qt_slots, count(*) AS qt_eventos,
    count(DISTINCT cd_pessoa_ok) AS qt_pacientes FROM v GROUP BY 1, 2, 3"""

PROFESSIONAL_WORKLOAD_SQL = _VALID_SQL + """ SELECT id_profissional, CAST(date_trunc('week', dt_agenda_ts) AS DATE) AS dt_semana,
    count(DISTINCT id_age_consulta_hor) AS qt_slots, count(DISTINCT cd_pessoa_ok) AS qt_pacientes
  FROM v WHERE id_profissional IS NOT NULL GROUP BY 1, 2"""

BOOKING_LEAD_DAYS_SQL = _VALID_SQL + """ SELECT id_especialidade, count(*) AS qt_eventos,
    avg(CAST(dt_agenda_ts AS DATE) - CAST(dt_atualizacao AS DATE)) AS media_dias,
    CAST(min(CAST(dt_agenda_ts AS DATE) - CAST(dt_atualizacao AS DATE)) AS BIGINT) AS min_dias,
    CAST(max(CAST(dt_agenda_ts AS DATE) - CAST(dt_atualizacao AS DATE)) AS BIGINT) AS max_dias
  FROM v GROUP BY 1"""

SLOT_PATIENT_CONFLICTS_SQL = f"""SELECT id_age_consulta_hor, count(DISTINCT cd_pessoa) AS qt_pacientes, count(*) AS qt_eventos
  FROM ({BOOKING_INGEST_SQL}) WHERE ie_valido = 'S' GROUP BY 1 HAVING count(DISTINCT cd_pessoa) >= 2"""

REFERRAL_FLOWS_SQL = """SELECT cd_unidade_solicitante, cd_unidade_executante, count(*) AS qt_eventos,
    count(DISTINCT id_age_consulta_hor) AS qt_slots
  FROM tbl_agendamento_consulta WHERE tp_evento = 'A' GROUP BY 1, 2"""

DISTINCT_PATIENTS_PER_UNIT_SQL = """SELECT cd_unidade_executante, CAST(date_trunc('month', dt_atualizacao) AS DATE) AS dt_mes,
    count(*) AS qt_eventos, count(DISTINCT cd_cliente) AS qt_clientes
  FROM tbl_agendamento_consulta WHERE cd_cliente IS NOT NULL GROUP BY 1, 2"""

SLOT_EVENT_TIMELINE_SQL = _TRANSFERS_SQL + """,
  allev AS (SELECT slot, dt_atualizacao, nr_sequencia, k, true AS ap FROM ev WHERE k = 'B'
            UNION ALL SELECT id_age_consulta_hor, dt_atualizacao, nr_sequencia, 'C', ie_aplicado = 'S' FROM ca
            UNION ALL SELECT id_age_consulta_hor, dt_atualizacao, nr_sequencia, 'T', ie_aplicado = 'S' FROM ta)
  SELECT slot AS id_age_consulta_hor, nr_sequencia, dt_atualizacao,
    CASE k WHEN 'B' THEN 'agendamento' WHEN 'C' THEN 'cancelamento' ELSE 'transferencia' END AS ds_evento,
    CASE WHEN ap THEN 'S' ELSE 'N' END AS ie_aplicado,
    last_value(CASE WHEN ap THEN CASE WHEN k = 'C' THEN 'cancelado' ELSE 'agendado' END END IGNORE NULLS)
      OVER (PARTITION BY slot ORDER BY dt_atualizacao, nr_sequencia, k
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ie_situacao_apos
  FROM allev"""
