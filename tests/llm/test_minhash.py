"""Near duplicates by MinHash against a comparison of all pairs. The texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from careflow.llm import minhash
from careflow.llm.minhash import COORDINATES, MATCHES, WIDE, agreements, minhash_groups


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i: i + 2]) for i in range(len(w) - 1)} if len(w) >= 2 else ({tuple(w)} if w else set())


def expected(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def corpus():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeéfg") for _ in range(rng.randint(1, 9)))
    texts = [None, "", " \t\n", "One", "one", "one TWO", "One two", "two one", "a a a a", "a a"]
    for _ in range(60):
        base = [word() for _ in range(rng.choice((2, 5, 6, 11, 30, 90, 300)))]
        for _ in range(rng.randint(1, 5)):
            texts.append(rng.choice(" \n\t").join(word() if rng.random() < 0.04 else w for w in base))
    for rate in (0.01, 0.05, 0.12):  # large groups whose copies are near, on the edge and apart
        base = [word() for _ in range(60)]
        texts += [" ".join(word() if rng.random() < rate else w for w in base) for _ in range(90)]
    return [(i * 3 + 7, t) for i, t in enumerate(texts + texts[20:60])]


@pytest.mark.parametrize("wide", [minhash.WIDE, 3])
def test_groups_match_all_pairs(spark, monkeypatch, wide):
    monkeypatch.setattr(minhash, "WIDE", wide)
    monkeypatch.setattr(minhash, "_BLOCK", 16)
    monkeypatch.setattr(minhash, "SMALL", 2)
    docs = corpus()
    df = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, first string").repartition(5)
    got = minhash_groups(df).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(docs)


@pytest.mark.parametrize("other", [0.05, 0.2, 0.45])
def test_lists_hold_every_pair_that_agrees_and_grow_slowly(other):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 256, COORDINATES, dtype=np.uint8)
    short = np.where(rng.random((600, COORDINATES)) < other, rng.integers(0, 256, (600, COORDINATES)), base).astype(np.uint8)
    leaders, listed = minhash._Leaders(), {}
    for i in range(0, 600, 100):
        for heads, members in leaders.add(np.arange(i, i + 100), short[i: i + 100]):
            for head, member in zip(heads.tolist(), members.tolist()):
                listed.setdefault(head, {head}).add(member)
    near = [(a, b) for a, b in zip(*np.nonzero(agreements(short, short) >= MATCHES)) if a < b]
    assert near and all(any(a in one and b in one for one in listed.values()) for a, b in near)
    assert sum(map(len, listed.values())) < 600 * WIDE


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c"), (3, "a b c"), (4, "a b c"), (5, None)]
    schema = "doc_id long, text string"
    got = minhash_groups(spark.createDataFrame(rows, schema)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(None, None, True), (3, 3, True), (4, 3, False), (5, 5, True)}
    assert minhash_groups(spark.createDataFrame([], schema)).count() == 0
