"""Contacts on the wards between patients with an infection and all others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.dates import ts
from careflow.operators.stays import OPEN_STAY_END

PNEUMONIA = "J18"
HOUR = 3_600_000_000
DAY = 24 * HOUR
_CONTACTS = "nr_atendimento long, cd_pessoa long, tempo long, de long, ate long"


def ward_stays(stays: DataFrame, open_stay_end: str = OPEN_STAY_END) -> DataFrame:
    """``(nr_atendimento, cd_pessoa, ds_cid, setor, de, ate)``: the times of each stay in each ward, in microseconds since 1970."""
    micros = lambda c: F.timestamp_diff("MICROSECOND", ts("1970-01-01 00:00:00"), c)
    moves = F.array_sort(F.filter(F.arrays_zip(F.col("dt_mov_setores").alias("t"), F.col("ds_setores").alias("w")), lambda m: m["t"].isNotNull() & m["w"].isNotNull()))
    leaves = F.coalesce("dt_alta", ts(open_stay_end))
    spans = F.transform("_mov", lambda m, i: F.struct(m["w"].alias("setor"), micros(m["t"]).alias("de"),
                                                      micros(F.least(F.try_element_at("_mov", i + 2)["t"], leaves)).alias("ate")))
    return (stays.where(F.col("cd_pessoa").isNotNull()).withColumn("_mov", moves)
            .select("nr_atendimento", "cd_pessoa", "ds_cid", F.inline(spans)).where("de < ate"))


def infection_exposure(stays: DataFrame, cid: str = PNEUMONIA) -> DataFrame:
    """Stays that shared a ward with another patient's stay for the diagnosis ``cid``: hours added up over all such stays, first and last moment.

    Times are cut into days, and each ward's day is summed up on its own, in time proportional to its rows: no pairs are formed.
    """
    case = F.coalesce(F.upper(F.regexp_replace("ds_cid", r"^\s+|\s+$", "")).startswith(cid), F.lit(False))
    days = F.explode(F.sequence(F.floor(F.col("de") / DAY), F.floor((F.col("ate") - 1) / DAY)))
    daily = (ward_stays(stays).select("nr_atendimento", "cd_pessoa", "setor", "de", "ate", case.alias("caso"), days.alias("dia"))
             .withColumn("de", F.greatest("de", F.col("dia") * DAY)).withColumn("ate", F.least("ate", (F.col("dia") + 1) * DAY)))
    infected = daily.where("caso").select("setor", "dia").distinct()
    contacts = daily.join(infected, ["setor", "dia"], "left_semi").groupBy("setor", "dia").applyInPandas(_day_contacts, _CONTACTS)
    moment = lambda c: F.timestamp_add("MICROSECOND", c, ts("1970-01-01 00:00:00"))
    return (contacts.groupBy("nr_atendimento", "cd_pessoa")
            .agg((F.sum("tempo") / HOUR).alias("horas_contato"), moment(F.min("de")).alias("dt_primeiro"), moment(F.max("ate")).alias("dt_ultimo")))


def _day_contacts(rows: pd.DataFrame) -> pd.DataFrame:
    """Contacts in one ward on one day. Few patients have both a case and another stay there; they are compared without their own cases."""
    start = int(rows["dia"].iloc[0]) * DAY
    rows = rows.assign(de=rows["de"] - start, ate=rows["ate"] - start)
    cases, others = rows[rows["caso"]], rows[~rows["caso"]]
    both = others["cd_pessoa"].isin(cases["cd_pessoa"])
    groups = [(others[~both], cases)] + [(own, cases[cases["cd_pessoa"] != who]) for who, own in others[both].groupby("cd_pessoa")]
    found = pd.concat([_contacts(own, near) for own, near in groups])
    found[["de", "ate"]] += start
    return found[["nr_atendimento", "cd_pessoa", "tempo", "de", "ate"]]


def _contacts(stays: pd.DataFrame, cases: pd.DataFrame) -> pd.DataFrame:
    """The stays that overlap cases, with the summed overlap and the first and last moment of any."""
    starts, ends = np.sort(cases["de"].to_numpy()), np.sort(cases["ate"].to_numpy())

    def elapsed(points: np.ndarray, t: np.ndarray) -> np.ndarray:  # summed over all points before t
        sums = np.concatenate([[0], np.cumsum(points)])
        n = np.searchsorted(points, t, side="right")
        return n * t - sums[n]

    a, b = stays["de"].to_numpy(), stays["ate"].to_numpy()
    shared = lambda t: elapsed(starts, t) - elapsed(ends, t)
    # A case that is there at the stay's start makes that the first contact, else the next case to come does; the end mirrors this.
    present = np.searchsorted(starts, a, side="right") > np.searchsorted(ends, a, side="right")
    still = np.searchsorted(starts, b, side="left") > np.searchsorted(ends, b, side="left")
    following = np.append(starts, DAY)[np.searchsorted(starts, a, side="right")]
    gone = np.insert(ends, 0, 0)[np.searchsorted(ends, b, side="left")]
    out = stays.assign(tempo=shared(b) - shared(a), de=np.where(present, a, following), ate=np.where(still, b, gone))
    return out[out["tempo"] > 0]
