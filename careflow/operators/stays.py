"""Hospital-stay (``atendimento``) jobs: inpatient census with discharge
blockers, length of stay, ward occupancy, readmissions and daily movement.

Ward movements come as two parallel arrays (ward names, times), not always in
time order; they are zipped and sorted per row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.dates import month_start, seconds_between, ts
from careflow.functions.ordering import latest_before

AS_OF = "2025-10-01 00:00:00"
OPEN_STAY_END = "2026-07-01 00:00:00"  # where open stays end for occupancy counts
READMISSION_DAYS = 30


def _movements():
    return F.filter(F.arrays_zip(F.col("dt_mov_setores").alias("t"), F.col("ds_setores").alias("w")),
                    lambda m: m["t"].isNotNull())


def inpatient_census(stays: DataFrame, persons: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per stay open at ``as_of``: days so far, first and current ward, blockers."""
    cut = ts(as_of)
    moves = F.filter(_movements(), lambda m: m["t"] <= cut)
    t_first = F.array_min(F.transform(moves, lambda m: m["t"]))
    t_last = F.array_max(F.transform(moves, lambda m: m["t"]))
    ward_at = lambda t: F.array_max(F.transform(F.filter(moves, lambda m: m["t"] == t), lambda m: m["w"]))
    blocked = (F.coalesce("qt_exames_pendentes", F.lit(0)) > 0) | (F.coalesce("qt_pareceres_pendentes", F.lit(0)) > 0)
    open_now = (F.col("dt_entrada") <= cut) & (F.col("dt_alta").isNull() | (F.col("dt_alta") > cut))
    return (stays.where(open_now)
            .withColumn("_t_first", t_first).withColumn("_t_last", t_last)
            .join(persons.select("cd_pessoa", F.col("nm_pessoa").alias("nm_cliente"),
                                 F.col("dt_nascimento").alias("dt_nasc")), "cd_pessoa", "left")
            .select(F.col("nr_atendimento").alias("nr_ficha"), "cd_pessoa", "nm_cliente", "dt_nasc", "ds_cid",
                    ward_at(F.col("_t_first")).alias("ds_prim_setor"), ward_at(F.col("_t_last")).alias("ds_setor_atual"),
                    "ds_clinica", "ds_espec_med",
                    F.datediff(F.to_date(cut), F.to_date("dt_entrada")).cast("bigint").alias("qt_dias_inter"),
                    "qt_dias_prev_alta", "ie_pedido_alta_med",
                    F.when(blocked, "S").otherwise("N").alias("ie_entrave_alta")))


def discharge_blockers_by_specialty(census: DataFrame) -> DataFrame:
    """Open, blocked and discharge-ordered stays and mean days so far, per specialty."""
    return (census.groupBy("ds_espec_med")
            .agg(F.count(F.lit(1)).alias("qt_internados"),
                 F.count(F.when(F.col("ie_entrave_alta") == "S", 1)).alias("qt_com_entrave"),
                 F.count(F.when(F.col("ie_pedido_alta_med") == "S", 1)).alias("qt_alta_pedida"),
                 F.avg("qt_dias_inter").cast("double").alias("media_dias_inter")))


def _los_days():
    return seconds_between("dt_entrada", "dt_alta") / 86400.0


def length_of_stay_by_clinic(stays: DataFrame) -> DataFrame:
    """Discharged stays, mean and longest stay in days, per clinic and discharge month."""
    return (stays.where(F.col("dt_alta").isNotNull())
            .groupBy("ds_clinica", month_start("dt_alta").alias("dt_mes"))
            .agg(F.count(F.lit(1)).alias("qt_altas"), F.avg(_los_days()).alias("media_dias"),
                 F.max(_los_days()).alias("max_dias")))


def stay_length_quantiles(stays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of stay length per clinic (rank error ~1/accuracy)."""
    q = F.percentile_approx(_los_days(), [0.5, 0.9], accuracy)
    return (stays.where(F.col("dt_alta").isNotNull()).groupBy("ds_clinica")
            .agg(F.count(F.lit(1)).alias("qt_altas"), q.alias("_q"))
            .select("ds_clinica", "qt_altas", F.col("_q")[0].alias("p50_dias"), F.col("_q")[1].alias("p90_dias")))


def ward_occupancy_by_day(stays: DataFrame, open_stay_end: str = OPEN_STAY_END) -> DataFrame:
    """Patients present in each ward at midnight of each day.

    Each stay's ward intervals become the midnights they cover, so the work is
    proportional to patient-days and split by stay across tasks.
    """
    moves = F.array_sort(_movements())
    end_all = F.coalesce(F.col("dt_alta"), ts(open_stay_end))
    intervals = F.transform(moves, lambda m, i: F.struct(
        m["w"].alias("w"), m["t"].alias("start"),
        F.coalesce(F.try_element_at(moves, i + 2)["t"], end_all).alias("end")))
    iv = stays.select("nr_atendimento", F.explode(intervals).alias("iv")).select("nr_atendimento", "iv.*")
    first_mid = F.when(F.col("start") == F.to_date("start").cast("timestamp_ntz"), F.to_date("start")) \
        .otherwise(F.date_add(F.to_date("start"), 1))
    last_mid = F.when(F.col("end") == F.to_date("end").cast("timestamp_ntz"), F.date_sub(F.to_date("end"), 1)) \
        .otherwise(F.to_date("end"))
    days = (iv.where(F.col("start") < F.col("end"))
            .select("w", "nr_atendimento", first_mid.alias("d0"), last_mid.alias("d1"))
            .where(F.col("d0") <= F.col("d1"))
            .select(F.col("w").alias("ds_setor"), "nr_atendimento",
                    F.explode(F.sequence("d0", "d1")).alias("dt_dia")))
    # A stay's intervals are disjoint, so it is in one ward at any midnight: count rows.
    return days.groupBy("ds_setor", "dt_dia").agg(F.count(F.lit(1)).alias("qt_pacientes"))


def ward_transfer_counts(stays: DataFrame) -> DataFrame:
    """Ward-to-ward moves per day: consecutive movements of a stay (sorted by time,
    then ward) that change ward, counted by the day of the move."""
    moves = F.array_sort(_movements())
    pairs = F.filter(F.transform(F.slice(moves, 2, F.greatest(F.size(moves) - 1, F.lit(0))),
                                 lambda m, i: F.struct(F.element_at(moves, i + 1)["w"].alias("de"), m["w"].alias("para"),
                                                       m["t"].alias("t"))),
                     lambda p: ~p["de"].eqNullSafe(p["para"]))
    return (stays.select(F.explode(pairs).alias("p"))
            .groupBy(F.to_date("p.t").alias("dt_dia"), F.col("p.de").alias("ds_setor_origem"),
                     F.col("p.para").alias("ds_setor_destino"))
            .agg(F.count(F.lit(1)).alias("qt_transferencias")))


def readmission_30_days(stays: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Stays starting 0..``days`` days after the same patient's previous discharge."""
    prev = F.struct(F.col("nr_atendimento").alias("nr"), F.col("dt_alta").alias("alta"))
    with_prev = latest_before(stays.select("nr_atendimento", "cd_pessoa", "dt_entrada", "dt_alta"), ["cd_pessoa"],
                              F.unix_date(F.to_date("dt_entrada")), [F.col("dt_entrada"), F.col("nr_atendimento")],
                              prev, "_prev")
    gap = seconds_between(F.col("_prev.alta"), F.col("dt_entrada"))
    return (with_prev.where(F.col("_prev.alta").isNotNull() & (gap >= 0) & (gap <= days * 86400))
            .select("nr_atendimento", "cd_pessoa", F.col("_prev.nr").alias("nr_atendimento_anterior"),
                    F.floor(gap / 86400).cast("bigint").alias("qt_dias_intervalo")))


def daily_admissions_discharges(stays: DataFrame) -> DataFrame:
    """Admissions, discharges and patients in house at the end of every day in range.

    A stay is in house at the end of each day from its admission date up to
    the day before its discharge date (open stays: up to the last day of the
    range), so in-house counts are a count over each stay's days: parallel
    across stays, with no running total over the calendar.
    """
    adm, alta = F.to_date("dt_entrada"), F.to_date("dt_alta")
    bounds = stays.agg(F.min(adm).alias("lo"), F.greatest(F.max(adm), F.max(alta)).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt_dia"))
    range_end = bounds.select("hi").scalar()  # a scalar subquery, evaluated once
    last_day = F.coalesce(F.date_sub(alta, 1), range_end)
    in_house = (stays.where(last_day >= adm)
                .select(F.explode(F.sequence(adm, last_day)).alias("dt_dia"))
                .groupBy("dt_dia").agg(F.count(F.lit(1)).alias("fim")))
    admitted = stays.groupBy(adm.alias("dt_dia")).agg(F.count(F.lit(1)).alias("adm"))
    discharged = stays.where(alta.isNotNull()).groupBy(alta.alias("dt_dia")).agg(F.count(F.lit(1)).alias("alt"))
    out = (calendar.join(admitted, "dt_dia", "left").join(discharged, "dt_dia", "left").join(in_house, "dt_dia", "left")
           .na.fill(0, ["adm", "alt", "fim"]))
    return out.select("dt_dia", F.col("adm").cast("bigint").alias("qt_admissoes"),
                      F.col("alt").cast("bigint").alias("qt_altas"), F.col("fim").cast("bigint").alias("qt_internados_fim"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

LENGTH_OF_STAY_BY_CLINIC_SQL = """SELECT ds_clinica, CAST(date_trunc('month', dt_alta) AS DATE) AS dt_mes, count(*) AS qt_altas,
    avg(epoch_us(dt_alta - dt_entrada) / 86400e6) AS media_dias, max(epoch_us(dt_alta - dt_entrada) / 86400e6) AS max_dias
  FROM atendimento WHERE dt_alta IS NOT NULL GROUP BY 1, 2"""

READMISSION_30_DAYS_SQL = """SELECT nr_atendimento, cd_pessoa, prev_nr AS nr_atendimento_anterior,
    CAST(floor(epoch_us(dt_entrada - prev_alta) / 86400e6) AS BIGINT) AS qt_dias_intervalo
  FROM (SELECT *, lag(nr_atendimento) OVER w AS prev_nr, lag(dt_alta) OVER w AS prev_alta
        FROM atendimento WINDOW w AS (PARTITION BY cd_pessoa ORDER BY dt_entrada, nr_atendimento))
  WHERE prev_alta IS NOT NULL AND dt_entrada >= prev_alta
    AND epoch_us(dt_entrada - prev_alta) <= 30 * 86400e6"""

DAILY_ADMISSIONS_DISCHARGES_SQL = """WITH days AS (
    SELECT CAST(unnest(generate_series(min(CAST(dt_entrada AS DATE)),
      greatest(max(CAST(dt_entrada AS DATE)), max(CAST(dt_alta AS DATE))), INTERVAL 1 DAY)) AS DATE) AS dt_dia
    FROM atendimento)
  SELECT d.dt_dia,
    (SELECT count(*) FROM atendimento WHERE CAST(dt_entrada AS DATE) = d.dt_dia) AS qt_admissoes,
    (SELECT count(*) FROM atendimento WHERE CAST(dt_alta AS DATE) = d.dt_dia) AS qt_altas,
    (SELECT count(*) FROM atendimento WHERE dt_entrada < d.dt_dia + INTERVAL 1 DAY
       AND (dt_alta IS NULL OR dt_alta >= d.dt_dia + INTERVAL 1 DAY)) AS qt_internados_fim
  FROM days d"""

INPATIENT_CENSUS_SQL = """WITH s AS (
    SELECT a.*, list_filter(list_zip(dt_mov_setores, ds_setores),
      lambda m: m[1] IS NOT NULL AND m[1] <= TIMESTAMP '2025-10-01 00:00:00') AS mv
    FROM atendimento a
    WHERE dt_entrada <= TIMESTAMP '2025-10-01 00:00:00' AND (dt_alta IS NULL OR dt_alta > TIMESTAMP '2025-10-01 00:00:00')),
  t AS (SELECT *, list_min(list_transform(mv, lambda m: m[1])) AS t0, list_max(list_transform(mv, lambda m: m[1])) AS t1
        FROM s)
  SELECT t.nr_atendimento AS nr_ficha, t.cd_pessoa, p.nm_pessoa AS nm_cliente, p.dt_nascimento AS dt_nasc, t.ds_cid,
    list_max(list_transform(list_filter(mv, lambda m: m[1] = t0), lambda m: m[2])) AS ds_prim_setor,
    list_max(list_transform(list_filter(mv, lambda m: m[1] = t1), lambda m: m[2])) AS ds_setor_atual,
    t.ds_clinica, t.ds_espec_med,
    CAST(DATE '2025-10-01' - CAST(t.dt_entrada AS DATE) AS BIGINT) AS qt_dias_inter, t.qt_dias_prev_alta,
    t.ie_pedido_alta_med,
    CASE WHEN coalesce(t.qt_exames_pendentes, 0) > 0 OR coalesce(t.qt_pareceres_pendentes, 0) > 0 THEN 'S' ELSE 'N' END
      AS ie_entrave_alta
  FROM t LEFT JOIN pessoa p ON p.cd_pessoa = t.cd_pessoa"""

DISCHARGE_BLOCKERS_BY_SPECIALTY_SQL = f"""SELECT ds_espec_med, count(*) AS qt_internados,
    count(*) FILTER (WHERE ie_entrave_alta = 'S') AS qt_com_entrave,
    count(*) FILTER (WHERE ie_pedido_alta_med = 'S') AS qt_alta_pedida, avg(qt_dias_inter) AS media_dias_inter
  FROM ({INPATIENT_CENSUS_SQL}) GROUP BY ds_espec_med"""

WARD_OCCUPANCY_BY_DAY_SQL = """WITH mv AS (
    SELECT nr_atendimento, coalesce(dt_alta, TIMESTAMP '2026-07-01 00:00:00') AS fim,
      unnest(list_sort(list_filter(list_zip(dt_mov_setores, ds_setores), lambda m: m[1] IS NOT NULL))) AS m
    FROM atendimento),
  iv AS (SELECT nr_atendimento, m[2] AS w, m[1] AS t0,
           coalesce(lead(m[1]) OVER (PARTITION BY nr_atendimento ORDER BY m[1], m[2]), fim) AS t1 FROM mv),
  d AS (SELECT w, nr_atendimento, unnest(generate_series(CAST(date_trunc('day', t0 - INTERVAL 1 MICROSECOND)
          + INTERVAL 1 DAY AS TIMESTAMP), t1 - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS mid FROM iv WHERE t0 < t1)
  SELECT w AS ds_setor, CAST(mid AS DATE) AS dt_dia, count(DISTINCT nr_atendimento) AS qt_pacientes
  FROM d GROUP BY 1, 2"""

WARD_TRANSFER_COUNTS_SQL = """WITH mv AS (
    SELECT nr_atendimento,
      unnest(list_sort(list_filter(list_zip(dt_mov_setores, ds_setores), lambda m: m[1] IS NOT NULL))) AS m
    FROM atendimento),
  seqd AS (SELECT m[1] AS t, m[2] AS w, lag(m[2]) OVER (PARTITION BY nr_atendimento ORDER BY m[1], m[2]) AS de,
             row_number() OVER (PARTITION BY nr_atendimento ORDER BY m[1], m[2]) AS rn FROM mv)
  SELECT CAST(t AS DATE) AS dt_dia, de AS ds_setor_origem, w AS ds_setor_destino, count(*) AS qt_transferencias
  FROM seqd WHERE rn > 1 AND de IS DISTINCT FROM w GROUP BY 1, 2, 3"""
