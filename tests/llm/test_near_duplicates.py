"""The similarity join against a comparison of all pairs. The texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careflow.llm import near_duplicates
from careflow.llm.near_duplicates import near_duplicate_groups, signatures


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i: i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def expected(docs):
    sets = {i: shingles(t) for i, t in docs}
    part = {i: i for i in sets}

    def find(x):
        while part[x] != x:
            x = part[x]
        return x

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                part[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéfg") for _ in range(rng.randint(1, 12)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "One two", "one TWO", "two one", "a b c d", "a b c d", "x" * 3000 + " y", "x" * 3000 + " Y"]
    for _ in range(60):
        base = [word() for _ in range(rng.choice((5, 6, 7, 12, 30, 80, 400)))]
        for _ in range(rng.randint(1, 5)):
            copy = [word() if rng.random() < 0.012 else w for w in base]
            texts.append(rng.choice(" \n\t").join(copy))
    for _ in range(40):  # a passage that many documents share, alone or with little else
        texts.append(" ".join(passage + [word() for _ in range(rng.choice((0, 1, 3, 9, 40)))]))
    texts += texts[20:60]
    return [(i * 3 + 7, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("chunk", [1024, 8])
def test_groups_match_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    docs = corpus()
    df = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, first string").repartition(5)
    got = near_duplicate_groups(df).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(docs)


def test_large_texts_are_compared_in_small_chunks(spark, monkeypatch):
    rng, compare, largest = random.Random(8), near_duplicates._compare, []

    def measured(tasks, texts, shingle_words):
        sizes = tasks.join(texts, tasks["member"] == texts["doc_id"]).groupBy("head", "i", "j").agg(F.sum("size").alias("size"))
        largest.append(sizes.agg(F.max("size")).first()[0] or 0)
        return compare(tasks, texts, shingle_words)

    monkeypatch.setattr(near_duplicates, "CHUNK_BYTES", 100_000)
    monkeypatch.setattr(near_duplicates, "_compare", measured)
    base = [str(rng.random()) for _ in range(1000)]
    docs = [(i, " ".join([*base, str(i)])) for i in range(60)]
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert 0 < max(largest) < sum(len(t) for _, t in docs) / 3


def test_signatures_are_shuffled_once_and_need_no_window(spark):
    signed = spark.createDataFrame([(1, i) for i in range(5, 50)] + [(2, 7), (2, 6), (3, 4)], "signature long, doc_id long")
    met = near_duplicates._met(signed)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, met.collect())) == sorted([(5, i) for i in range(6, 50)] + [(6, 7)])
    assert "Window" not in plan and plan.count("hashpartitioning(signature") == 1


def test_heads_are_remembered_across_batches():
    batch = lambda s, d: pa.RecordBatch.from_pydict({"signature": pa.array(s, pa.int64()), "doc_id": pa.array(d, pa.int64())})
    found = near_duplicates._heads(iter([batch([0, 1, 1], [9, 2, 3]), batch([], []), batch([1, 1, 2], [4, 4, 5]), batch([2, 3], [6, 7])]))
    assert [pair for b in found for pair in zip(*b.to_pydict().values())] == [(2, 3), (2, 4), (2, 4), (5, 6)]


def test_row_without_id_has_no_group(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, None), (3, 3), (4, 3)}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("common_share", [0, 0.5, 1])
def test_similar_sets_share_a_signature(common_share):
    rng = np.random.default_rng(1)
    for size in (1, 2, 4, 5, 8, 9, 17, 60, 300):
        for _ in range(60):
            union = np.unique(rng.integers(1, 2**63, size, dtype=np.uint64))
            drop = rng.permutation(len(union))[: len(union) // 5]
            cut = rng.integers(0, len(drop) + 1)
            a, b = np.delete(union, drop[:cut]), np.delete(union, drop[cut:])
            common = union[: int(len(union) * common_share)]
            found, of = signatures([a, b], common)
            assert set(found[of == 0]) & set(found[of == 1])
