"""Ward contacts against a comparison of all pairs of stays, on the test tables and on one crowded ward."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from careflow.operators.exposure import infection_exposure
from careflow.sources.tables import read_table

SCHEMA = ("nr_atendimento long, cd_pessoa long, ds_cid string, dt_alta timestamp_ntz, ds_setores array<string>, "
          "dt_mov_setores array<timestamp_ntz>")


def all_pairs(rows, cid="J18"):
    spans = []
    for r in rows:
        left = r.dt_alta or datetime(2026, 7, 1)
        moves = sorted((t, w) for t, w in zip(r.dt_mov_setores, r.ds_setores) if t and w is not None)
        for i, (t, w) in enumerate(moves):
            end = min(moves[i + 1][0], left) if i + 1 < len(moves) else left
            if t < end:
                spans.append((r.nr_atendimento, r.cd_pessoa, (r.ds_cid or "").strip().upper().startswith(cid), w, t, end))
    out = defaultdict(list)
    for n, p, sick, w, a, b in spans:
        for _, q, case, v, c, d in spans:
            if case and not sick and p != q and v == w and max(a, c) < min(b, d):
                out[n, p].append((max(a, c), min(b, d)))
    return {k: (round(sum((b - a).total_seconds() for a, b in v) / 3600, 6), min(v)[0], max(b for _, b in v)) for k, v in out.items()}


def check(stays):
    got = infection_exposure(stays).collect()
    assert len({r.nr_atendimento for r in got}) == len(got) > 0
    assert {(r[0], r[1]): (round(r.horas_contato, 6), r.dt_primeiro, r.dt_ultimo) for r in got} == all_pairs(stays.collect())


def test_contacts_on_the_tables(spark, sf0001):
    check(read_table(spark, sf0001, "atendimento"))


def test_contacts_on_a_crowded_ward(spark):
    rng = random.Random(3)
    rows = []
    for i in range(150):  # few patients, so that many are beside their own cases; whole hours, so that many times only touch
        times = [datetime(2025, 3, 1) + timedelta(hours=rng.randrange(120)) for _ in range(3)]
        cid = rng.choice((" j189", "J18", "A00", "B01", None, "", "I10", "C50"))
        rows.append((i, rng.randrange(12) if i % 3 else 1, cid, max(times) + timedelta(hours=rng.randrange(-30, 40)), [rng.choice(("UTI", "UTI", "B", None)) for _ in times], times))
    check(spark.createDataFrame(rows, SCHEMA))


def test_nobody_there(spark):
    assert infection_exposure(spark.createDataFrame([], SCHEMA)).isEmpty()
