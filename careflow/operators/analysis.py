"""Hospital stays as data for planning and research: when open stays will end, the usual routes through the wards, and extracts that identify nobody."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.dates import seconds_between, ts

AS_OF = "2025-10-01 00:00:00"
ROUTE_STAYS = 10  # stays that share a usual route, at least, and the least share of them
ROUTE_SHARE = 0.001
PATIENTS = 5
DAY = 24 * 3600


def _lengths(stays: DataFrame, as_of: str) -> DataFrame:
    """Stays begun by ``as_of`` with their whole days so far, and whether they are open then."""
    now = ts(as_of)
    open_ = F.col("dt_alta").isNull() | (F.col("dt_alta") > now)
    return (stays.where((F.col("dt_entrada") <= now) & (F.col("dt_alta").isNull() | (F.col("dt_alta") >= F.col("dt_entrada"))))
            .select("nr_atendimento", "ds_clinica", open_.alias("aberto"),
                    F.floor(seconds_between("dt_entrada", F.when(open_, now).otherwise(F.col("dt_alta"))) / DAY).alias("dias")))


def stay_survival(stays: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """``(ds_clinica, dias, prob)``: the Kaplan-Meier share of patients still in hospital after each number of days that some stay has.

    Open stays count as in hospital for the days that they have lasted. Between the days listed the share stays as it is.
    """
    days = _lengths(stays, as_of).groupBy("ds_clinica", "dias").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("aberto"), 1)).alias("altas"))
    clinic = Window.partitionBy("ds_clinica").orderBy("dias")
    left = F.sum("n").over(Window.partitionBy("ds_clinica").orderBy(F.desc("dias")))
    days = days.withColumn("_fica", 1 - F.col("altas") / left)
    none_left = F.max((F.col("_fica") == 0).cast("int")).over(clinic) == 1  # a logarithm can't say so
    return days.select("ds_clinica", "dias", F.when(none_left, 0.0).otherwise(F.exp(F.sum(F.log(F.when(F.col("_fica") > 0, F.col("_fica")))).over(clinic))).alias("prob"))


def discharge_forecast(stays: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per open stay, the chance that it ends within seven days, and the days until half of such patients have left."""
    open_ = _lengths(stays, as_of).where("aberto").drop("aberto")
    curve = stay_survival(stays, as_of).groupBy("ds_clinica").agg(F.sort_array(F.collect_list(F.struct("dias", "prob"))).alias("curva"))  # one item a day
    ages = open_.select("ds_clinica", "dias").distinct().alias("a").join(curve.alias("c"), F.expr("a.ds_clinica <=> c.ds_clinica")).select("a.*", "curva")
    at = lambda day: F.coalesce(F.element_at(F.filter("curva", lambda x: x["dias"] <= day), -1)["prob"], F.lit(1.0))
    ages = ages.withColumn("_hoje", at(F.col("dias"))).withColumn("_semana", at(F.col("dias") + 7))
    half = F.filter("curva", lambda x: (x["dias"] > F.col("dias")) & (x["prob"] <= F.col("_hoje") / 2 + 1e-9))
    ages = ages.select(F.col("ds_clinica").alias("_clinica"), F.col("dias").alias("_dias"), (1 - F.col("_semana") / F.col("_hoje")).alias("prob_alta_7_dias"),
                       (F.get(half, F.lit(0))["dias"] - F.col("dias")).alias("qt_dias_prev"))
    return (open_.join(ages, F.expr("ds_clinica <=> _clinica and dias = _dias"))
            .select("nr_atendimento", "ds_clinica", F.col("dias").alias("qt_dias_internado"), "prob_alta_7_dias", "qt_dias_prev"))


def ward_routes(stays: DataFrame) -> DataFrame:
    """``(nr_atendimento, rota)``: each stay's wards in order of time, a ward that follows itself once. Stays without a ward are left out."""
    moves = F.transform(F.arrays_zip(F.col("dt_mov_setores").alias("t"), F.col("ds_setores").alias("w")), lambda m, i: F.struct(m["t"].alias("t"), i.alias("i"), m["w"].alias("w")))
    known = F.sort_array(F.filter(moves, lambda m: m["t"].isNotNull() & m["w"].isNotNull()))
    wards = stays.select("nr_atendimento", F.transform(known, lambda m: m["w"]).alias("_w"))
    return wards.select("nr_atendimento", F.filter("_w", lambda w, i: (i == 0) | (w != F.get(F.col("_w"), i - 1))).alias("rota")).where(F.size("rota") > 0)


def frequent_ward_routes(stays: DataFrame) -> DataFrame:
    """Sequences of wards that many stays pass in that order, other wards between them allowed (Spark's PrefixSpan)."""
    routes = ward_routes(stays)
    n = routes.count()
    least = max(ROUTE_STAYS, -(-n // round(1 / ROUTE_SHARE)))
    if n < least:
        return stays.select(F.lit("").alias("ds_rota"), F.lit(0).cast("bigint").alias("qt_setores"), F.lit(0).cast("bigint").alias("qt_atendimentos")).limit(0)
    span = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=1_000_000, sequenceCol="passos")
    found = span.findFrequentSequentialPatterns(routes.select(F.transform("rota", lambda w: F.array(w)).alias("passos")))
    return (found.where(F.size("sequence") > 1).select(F.array_join(F.flatten("sequence"), " > ").alias("ds_rota"), F.size("sequence").cast("bigint").alias("qt_setores"),
                                                       F.col("freq").alias("qt_atendimentos")))


def research_extract(stays: DataFrame, persons: DataFrame, k: int = PATIENTS) -> DataFrame:
    """Stays with the patient's traits, each combination shared by at least ``k`` patients.

    Stays too rare at one level are tried at the next, with a coarser period and in the end without the clinic; what is still rare then stays out.
    """
    born, come = F.col("dt_nascimento"), F.col("dt_entrada")
    day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    years = F.year(come) - F.year(born) - (day(come) < day(born)).cast("int")
    days = F.floor(seconds_between("dt_entrada", "dt_alta") / DAY)
    left = (stays.join(persons.select("cd_pessoa", "dt_nascimento", "ie_sexo"), "cd_pessoa", "left")
            .select("cd_pessoa", "dt_entrada", F.when(born <= come, F.floor(years / 10) * 10).alias("qt_idade"), F.upper(F.trim("ie_sexo")).alias("ie_sexo"),
                    "ds_clinica", "ds_cid", F.when(F.col("dt_alta") >= come, days).alias("qt_dias")))
    traits, released = ["qt_idade", "ie_sexo", "ds_clinica", "dt_periodo"], []
    for level, period in enumerate(("month", "quarter", "year"), 1):
        left = left.withColumn("dt_periodo", F.trunc(F.to_date("dt_entrada"), period))
        if level == 3:
            left = left.withColumn("ds_clinica", F.lit(None).cast("string"))
        left = left.withColumn("_t", F.to_json(F.struct(*traits), {"ignoreNullFields": "false"}))
        common = left.select("_t", "cd_pessoa").distinct().groupBy("_t").count().where(F.col("count") >= k).select("_t")
        released.append(left.join(common, "_t", "left_semi").select(F.lit(level).cast("bigint").alias("nr_nivel"), *traits, "ds_cid", "qt_dias"))
        left = left.join(common, "_t", "left_anti")
    return released[0].unionByName(released[1]).unionByName(released[2])


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs return.

DISCHARGE_FORECAST_SQL = """WITH s AS (SELECT nr_atendimento, ds_clinica, (dt_alta IS NULL OR dt_alta > TIMESTAMP '2025-10-01') AS aberto,
      CAST(floor(epoch(least(coalesce(dt_alta, TIMESTAMP '2025-10-01'), TIMESTAMP '2025-10-01') - dt_entrada) / 86400) AS BIGINT) AS dias
    FROM atendimento WHERE dt_entrada <= TIMESTAMP '2025-10-01' AND (dt_alta IS NULL OR dt_alta >= dt_entrada)),
  d AS (SELECT ds_clinica, dias, count(*) FILTER (NOT aberto) AS altas, sum(count(*)) OVER (PARTITION BY ds_clinica ORDER BY dias DESC) AS n FROM s GROUP BY 1, 2),
  k AS (SELECT ds_clinica, dias, product(1 - altas / n) OVER (PARTITION BY ds_clinica ORDER BY dias) AS p FROM d),
  u AS (SELECT DISTINCT ds_clinica, dias FROM s WHERE aberto),
  f AS (SELECT u.*, (SELECT arg_max(p, k.dias) FROM k WHERE k.ds_clinica IS NOT DISTINCT FROM u.ds_clinica AND k.dias <= u.dias) AS hoje,
      (SELECT arg_max(p, k.dias) FROM k WHERE k.ds_clinica IS NOT DISTINCT FROM u.ds_clinica AND k.dias <= u.dias + 7) AS semana FROM u),
  h AS (SELECT f.*, (SELECT min(k.dias) FROM k WHERE k.ds_clinica IS NOT DISTINCT FROM f.ds_clinica AND k.dias > f.dias AND k.p <= f.hoje / 2 + 1e-9) AS metade FROM f)
  SELECT s.nr_atendimento, s.ds_clinica, s.dias AS qt_dias_internado, 1 - semana / hoje AS prob_alta_7_dias, metade - s.dias AS qt_dias_prev
  FROM s JOIN h ON s.aberto AND s.ds_clinica IS NOT DISTINCT FROM h.ds_clinica AND s.dias = h.dias"""

RESEARCH_EXTRACT_SQL = """WITH a AS (SELECT s.*, upper(trim(p.ie_sexo)) AS sexo, CAST(greatest(datediff('second', s.dt_entrada, s.dt_alta), -1) // 86400 AS BIGINT) AS d,
      CASE WHEN p.dt_nascimento <= s.dt_entrada THEN datesub('year', CAST(p.dt_nascimento AS DATE), CAST(s.dt_entrada AS DATE)) // 10 * 10 END AS idade
    FROM atendimento s LEFT JOIN pessoa p USING (cd_pessoa)),
  l1 AS (SELECT *, count(DISTINCT cd_pessoa) OVER (PARTITION BY idade, sexo, ds_clinica, date_trunc('month', dt_entrada)) AS n FROM a),
  l2 AS (SELECT * REPLACE (count(DISTINCT cd_pessoa) OVER (PARTITION BY idade, sexo, ds_clinica, date_trunc('quarter', dt_entrada)) AS n) FROM l1 WHERE n < 5),
  l3 AS (SELECT * REPLACE (count(DISTINCT cd_pessoa) OVER (PARTITION BY idade, sexo, date_trunc('year', dt_entrada)) AS n, NULL AS ds_clinica) FROM l2 WHERE n < 5),
  r AS (SELECT 1 AS nivel, 'month' AS p, * FROM l1 WHERE n >= 5 UNION ALL SELECT 2, 'quarter', * FROM l2 WHERE n >= 5 UNION ALL SELECT 3, 'year', * FROM l3 WHERE n >= 5)
  SELECT CAST(nivel AS BIGINT) AS nr_nivel, CAST(idade AS BIGINT) AS qt_idade, sexo AS ie_sexo, ds_clinica, CAST(date_trunc(p, dt_entrada) AS DATE) AS dt_periodo, ds_cid,
    CASE WHEN dt_alta >= dt_entrada THEN d END AS qt_dias FROM r"""
