"""Jobs about whole patients: the timeline of all that happened to one, and the merge of patients registered more than once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.dates import seconds_between, ts
from careflow.functions.ordering import day_bucket
from careflow.functions.text import name_key

NEVER = "9999-12-31 00:00:00"
MERGED_FIELDS = ("nm_pessoa", "nr_cpf", "nr_celular", "ds_email", "identificador_dw", "dt_obito")


def patient_events(persons: DataFrame, stays: DataFrame, agenda: DataFrame, reminders: DataFrame) -> DataFrame:
    """``(cd_pessoa, dt_evento, ds_evento, nr_referencia, dt_ate)``; ``dt_ate`` is when the stay ends that an admission begins."""
    def events(rows: DataFrame, name: str, time: str, reference: str, until: Column | None = None) -> DataFrame:
        until = F.lit(None).cast("timestamp_ntz") if until is None else until
        return rows.select("cd_pessoa", F.col(time).cast("timestamp_ntz").alias("dt_evento"), F.lit(name).alias("ds_evento"),
                           F.col(reference).alias("nr_referencia"), until.alias("dt_ate"))

    booked = agenda.where(F.upper(F.trim("ie_status_agenda")) != "C")
    reminded = reminders.join(agenda.select(F.col("nr_sequencia").alias("nr_seq_agenda"), "cd_pessoa"), "nr_seq_agenda")
    return (events(booked, "agendamento", "dt_agenda", "nr_sequencia")
            .union(events(reminded, "lembrete", "dt_envio", "nr_seq_lembrete"))
            .union(events(stays, "internacao", "dt_entrada", "nr_atendimento", F.coalesce("dt_alta", ts(NEVER))))
            .union(events(stays, "alta", "dt_alta", "nr_atendimento"))
            .union(events(persons.select("cd_pessoa", "dt_obito", F.col("cd_pessoa").alias("_ref")), "obito", "dt_obito", "_ref"))
            .where(F.col("cd_pessoa").isNotNull() & F.col("dt_evento").isNotNull()))


def patient_journey(persons: DataFrame, stays: DataFrame, agenda: DataFrame, reminders: DataFrame) -> DataFrame:
    """One numbered timeline per patient, with the minutes since the event before and whether the patient was in a stay.

    A patient is inside at a moment if, of all stays begun by then, the latest end is still to come; so a running maximum finds it, and
    no event meets the list of stays. Numbers, times and that maximum are carried over from day to day through a
    small summary, so a patient with very many events is spread over as many tasks as days.
    """
    events = patient_events(persons, stays, agenda, reminders).withColumn("_dia", day_bucket("dt_evento"))
    days = events.groupBy("cd_pessoa", "_dia").agg(F.count(F.lit(1)).alias("_n"), F.max("dt_evento").alias("_t"), F.max("dt_ate").alias("_a"))
    earlier = Window.partitionBy("cd_pessoa").orderBy("_dia").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("cd_pessoa", "_dia", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_antes"),
                       F.max("_t").over(earlier).alias("_t_antes"), F.max("_a").over(earlier).alias("_a_antes"))
    day = Window.partitionBy("cd_pessoa", "_dia")
    order = day.orderBy("dt_evento", "ds_evento", "nr_referencia")
    until_now = F.max("dt_ate").over(day.orderBy("dt_evento").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (events.withColumn("_i", F.row_number().over(order)).withColumn("_t", F.lag("dt_evento").over(order))
                .withColumn("_a", until_now).join(days, ["cd_pessoa", "_dia"]))
    before = F.coalesce("_t", "_t_antes")
    inside = F.coalesce(F.greatest("_a", "_a_antes") > F.col("dt_evento"), F.lit(False))
    return numbered.select("cd_pessoa", (F.col("_i") + F.col("_n_antes")).cast("bigint").alias("nr_ordem"), "dt_evento", "ds_evento", "nr_referencia",
                           F.floor(seconds_between(before, F.col("dt_evento")) / 60).cast("bigint").alias("qt_min_anterior"),
                           F.when(inside, "S").otherwise("N").alias("ie_internado"))


class PatientMerge(NamedTuple):
    people: DataFrame     # one row per person: the key that stays, how many rows it had, and the surviving values
    crossref: DataFrame   # every cd_pessoa with the one that is kept


def merge_duplicates(persons: DataFrame) -> PatientMerge:
    """Register rows with the same birth date and the same name key are one person; any other row is a person of its own.

    Each field comes from the most recently updated row that has a value for it. Both sides are found by plain
    aggregation, which combines before the shuffle, and no pairs are formed.
    """
    key = name_key("nm_pessoa")
    rows = persons.withColumn("_nome", key)
    known = F.col("dt_nascimento").isNotNull() & (F.coalesce("_nome", F.lit("")) != "")
    rows = (rows.withColumn("_nome", F.when(known, F.col("_nome")).otherwise("")).withColumn("_nasc", F.when(known, F.col("dt_nascimento")).otherwise(ts(NEVER)))
            .withColumn("_so", F.when(known, F.lit(-1)).otherwise(F.col("cd_pessoa"))))
    group = ["_nome", "_nasc", "_so"]
    newest = lambda c: F.max(F.when(has_value(persons, c), F.struct("dt_atualizacao", -F.col("cd_pessoa"), F.col(c).alias("v"))))["v"].alias(c)
    people = rows.groupBy(*group).agg(F.min("cd_pessoa").alias("cd_mantido"), F.count(F.lit(1)).alias("qt_registros"), *map(newest, MERGED_FIELDS))
    crossref = rows.select("cd_pessoa", *group).join(people.select(*group, "cd_mantido"), group).select("cd_pessoa", "cd_mantido").distinct()
    return PatientMerge(people.drop(*group).withColumnRenamed("cd_mantido", "cd_pessoa"), crossref)


def has_value(df: DataFrame, column: str) -> Column:
    """Whether a field says something: not null, not only white space, and no zero for an identifier."""
    kind = dict(df.dtypes)[column]
    if kind == "string":
        return F.col(column).rlike(r"\S")
    return F.col(column) != 0 if kind in ("bigint", "int") else F.col(column).isNotNull()


def duplicate_patient_merge(persons: DataFrame, stays: DataFrame, agenda: DataFrame) -> DataFrame:
    """One row per person, with the surviving values and the number of stays and appointments of all its register rows."""
    merge = merge_duplicates(persons)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        own = rows.groupBy("cd_pessoa").agg(F.count(F.lit(1)).alias("n")).join(merge.crossref, "cd_pessoa")
        return own.groupBy(F.col("cd_mantido").alias("cd_pessoa")).agg(F.sum("n").alias(name))

    out = merge.people.join(counted(stays, "qt_atendimentos"), "cd_pessoa", "left").join(counted(agenda, "qt_agendamentos"), "cd_pessoa", "left")
    return out.select("cd_pessoa", "qt_registros", *MERGED_FIELDS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("qt_atendimentos", "qt_agendamentos")))


def merged_register(persons: DataFrame, merge: PatientMerge) -> DataFrame:
    """The register with one row per person: the row of the key that stays, with the surviving values."""
    fresh = merge.people.select("cd_pessoa", *(F.col(c).alias(f"_{c}") for c in MERGED_FIELDS))
    return persons.join(fresh, "cd_pessoa").select(*(F.col(f"_{c}" if c in MERGED_FIELDS else c).alias(c) for c in persons.columns))


def repointed(rows: DataFrame, crossref: DataFrame) -> DataFrame:
    """``rows`` with each ``cd_pessoa`` replaced by the one that is kept; unknown and null ones stay as they are."""
    out = rows.join(crossref, "cd_pessoa", "left")
    return out.select(*(F.coalesce("cd_mantido", "cd_pessoa").alias(c) if c == "cd_pessoa" else c for c in rows.columns))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the job returns.

PATIENT_JOURNEY_SQL = """WITH e AS (
    SELECT cd_pessoa, dt_agenda AS dt_evento, 'agendamento' AS ds_evento, nr_sequencia AS nr_referencia FROM agenda_cliente WHERE upper(trim(ie_status_agenda)) <> 'C'
    UNION ALL SELECT a.cd_pessoa, dt_envio, 'lembrete', nr_seq_lembrete FROM tbl_lembrete_whatsapp l JOIN agenda_cliente a ON a.nr_sequencia = l.nr_seq_agenda
    UNION ALL SELECT cd_pessoa, dt_entrada, 'internacao', nr_atendimento FROM atendimento
    UNION ALL SELECT cd_pessoa, dt_alta, 'alta', nr_atendimento FROM atendimento
    UNION ALL SELECT cd_pessoa, dt_obito, 'obito', cd_pessoa FROM pessoa)
  SELECT cd_pessoa, row_number() OVER w AS nr_ordem, dt_evento, ds_evento, nr_referencia,
    CAST(floor(epoch(dt_evento - lag(dt_evento) OVER w) / 60) AS BIGINT) AS qt_min_anterior,
    CASE WHEN EXISTS (SELECT 1 FROM atendimento s WHERE s.cd_pessoa = e.cd_pessoa AND s.dt_entrada <= e.dt_evento AND (s.dt_alta > e.dt_evento OR s.dt_alta IS NULL))
      THEN 'S' ELSE 'N' END AS ie_internado
  FROM e WHERE cd_pessoa IS NOT NULL AND dt_evento IS NOT NULL
  WINDOW w AS (PARTITION BY cd_pessoa ORDER BY dt_evento, ds_evento, nr_referencia)"""
