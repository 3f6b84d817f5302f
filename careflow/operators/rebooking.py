"""New times for patients who asked to reschedule, in the free parts of the schedule.

The free times of rooms and of patients are the gaps between their appointments. In each round every open request picks a day on
which its room and its patient are free together for long enough; each room's day is then filled one request after another, and of times that
overlap for one patient the first is taken. Times given up are free in the next round. The rounds end when no open request
fits anywhere, so nobody is left waiting who could be served. Each round places at least one request for every patient and
every day that were asked for, so there are few; its result is written to the shared folder.

Times are whole microseconds since 1970, without time zone.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.dates import ts
from careflow.operators.messaging import reply_decisions
from careflow.operators.scheduling import norm_status
from careflow.session import saved

AS_OF = "2025-10-01 00:00:00"
MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
OPENS, CLOSES = 7 * 60 * MINUTE, 19 * 60 * MINUTE
DAYS = 30

_PLACED = "nr_sequencia long, cd_pessoa long, nr_seq_local long, de long, ate long"


def micros(c):
    return F.timestamp_diff("MICROSECOND", ts("1970-01-01 00:00:00"), c)


def rebooking_plan(agenda: DataFrame, reminders: DataFrame, returns: DataFrame, as_of: str = AS_OF, days: int = DAYS) -> DataFrame:
    """One row per appointment to rebook, with the start of its new time, or null where nothing is free.

    A new time has the same room and length and lies within opening hours on one of the ``days`` after ``as_of``.
    """
    asked = reply_decisions(returns, reminders, agenda, before=as_of).where("ds_resposta = 'REMARCAR'").select("nr_sequencia")
    length = F.col("nr_minuto_duracao") * MINUTE
    start = micros(F.col("dt_agenda"))
    columns = ["nr_sequencia", "cd_pessoa", "nr_seq_local"]
    requests = saved(agenda.join(asked, "nr_sequencia", "left_semi").where("nr_minuto_duracao > 0").select(*columns, length.alias("tempo")), "requests")
    first = F.floor(micros(ts(as_of)) / DAY) + 1
    booked = saved(agenda.where((F.col("nr_minuto_duracao") > 0) & ~F.equal_null(norm_status(), F.lit("C"))).select(
        *columns, start.alias("de"), (start + length).alias("ate")).where((F.col("ate") > first * DAY) & (F.col("de") < (first + days) * DAY)), "booked")
    moved = agenda.sparkSession.createDataFrame([], _PLACED)
    while True:
        placed = saved(_round(requests.join(moved, "nr_sequencia", "left_anti"),
                              booked.join(moved, "nr_sequencia", "left_anti").unionByName(moved), first, days), "placed")
        if placed.isEmpty():
            break
        moved = moved.unionByName(placed)
    new = moved.select("nr_sequencia", F.timestamp_add("MICROSECOND", F.col("de"), ts("1970-01-01 00:00:00")).alias("dt_agenda_nova"))
    return requests.select(columns).join(new, "nr_sequencia", "left")


def free_times(busy: DataFrame, keys: DataFrame, first, days: int) -> DataFrame:
    """``(key, dia, de, ate)``: the gaps between the busy times of each key in ``keys``, within opening hours."""
    key = keys.columns[0]
    every_day = lambda low, high: F.explode(F.sequence(low, high)).alias("dia")
    last = first + days - 1
    spans = (busy.join(keys, key, "left_semi").where((F.col("ate") > first * DAY) & (F.col("de") < (last + 1) * DAY))
             .select(key, "de", "ate", every_day(F.greatest(F.floor(F.col("de") / DAY), first), F.least(F.floor((F.col("ate") - 1) / DAY), last))))
    opens, closes = F.col("dia") * DAY + OPENS, F.col("dia") * DAY + CLOSES
    spans = spans.select(key, "dia", F.greatest("de", opens).alias("de"), F.least("ate", closes).alias("ate")).where("de < ate")
    ends = keys.select(key, every_day(first, last)).select(key, "dia", closes.alias("de"), closes.alias("ate"))
    so_far = Window.partitionBy(key, "dia").orderBy("de", "ate").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.unionByName(ends).select(key, "dia", F.coalesce(F.max("ate").over(so_far), opens).alias("_livre"), F.col("de").alias("ate"))
            .withColumnRenamed("_livre", "de").where("de < ate"))


def _round(requests: DataFrame, busy: DataFrame, first, days: int) -> DataFrame:
    """New times for some of the requests; none only if no request fits anywhere."""
    known = lambda c: requests.select(c).where(F.col(c).isNotNull()).distinct()
    rooms = free_times(busy, known("nr_seq_local"), first, days)
    people = free_times(busy, known("cd_pessoa"), first, days).withColumnsRenamed({"de": "_de", "ate": "_ate"})
    both = (requests.join(rooms, "nr_seq_local").where("ate - de >= tempo").join(people, ["cd_pessoa", "dia"], "left")
            .where("cd_pessoa is null or _de is not null")
            .select("nr_sequencia", "cd_pessoa", "nr_seq_local", "tempo", "dia", F.greatest("de", "_de").alias("de"), F.least("ate", "_ate").alias("ate"))
            .where("ate - de >= tempo"))
    options = both.groupBy("nr_sequencia", "cd_pessoa", "nr_seq_local", "tempo", "dia").agg(F.sort_array(F.collect_set(F.array("de", "ate"))).alias("livre"))
    picked = (options.groupBy("nr_sequencia", "cd_pessoa", "nr_seq_local", "tempo")
              .agg(F.min_by(F.struct("dia", "livre"), F.struct(F.xxhash64("nr_sequencia", "dia"), "dia")).alias("p")).select("*", "p.*").drop("p"))
    placed = picked.groupBy("nr_seq_local", "dia").applyInPandas(_fill_day, _PLACED)
    so_far = Window.partitionBy("cd_pessoa").orderBy("de", "nr_sequencia").rowsBetween(Window.unboundedPreceding, -1)
    alone = placed.where("cd_pessoa is null")
    return placed.where("cd_pessoa is not null").withColumn("_ate", F.max("ate").over(so_far)).where("_ate is null or _ate <= de").drop("_ate").unionByName(alone)


def _fill_day(asked: pd.DataFrame) -> pd.DataFrame:
    """Place requests in one room's day, short ones first, each as early as it fits."""
    taken: list[tuple[int, int]] = []
    rows = []
    for r in asked.sort_values(["tempo", "nr_sequencia"]).itertuples():
        for free_from, free_to in r.livre:
            at = free_from
            for low, high in taken:
                if low < at + r.tempo and at < high:
                    at = high
            if at + r.tempo <= free_to:
                taken = sorted([*taken, (at, at + r.tempo)])
                rows.append((r.nr_sequencia, r.cd_pessoa, r.nr_seq_local, at, at + r.tempo))
                break
    return pd.DataFrame(rows, columns=["nr_sequencia", "cd_pessoa", "nr_seq_local", "de", "ate"]).astype({"cd_pessoa": "Int64"})
