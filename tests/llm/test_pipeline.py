"""The stages from documents to training sequences, over small tables of made-up texts."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r")]


def prose(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def tables(spark, folder, rows, labels, items):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(600):
        text = prose(rng, 60)
        if i % 4 == 0:
            text[9:30:7] = ["zwovvex", "zwovvexo", "azwovvex"]
        rows.append((i, " ".join(text)))
        labels.append((i, 1, int(i % 4 == 0)))
    return rng, rows, labels


def test_each_stage_drops_what_it_names_and_keeps_the_rest(spark, tmp_path, corpus):
    rng, rows, labels = corpus
    item, long = prose(rng, 30), prose(rng, 300)
    toxic = " ".join([*prose(rng, 20), "zwovvex", "zwovvexi", *prose(rng, 20)])
    more = [(1001, "too short"), (1002, "again " * 60), (None, "also short"), (None, None), (1003, toxic), (None, toxic + " x"),
            (1010, " ".join(long)), (1011, " ".join([*long, "end"])), (1012, " ".join(long)), (1020, " ".join(prose(rng, 50) + item)),
            (None, " ".join(prose(rng, 70))), (1030, " ".join(prose(rng, 70)))]
    more.append(more[-1])
    folder = tables(spark, tmp_path, rows + more, labels, [("q", " ".join(item))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        before = docs.collect()
        docs = corpus_pipeline.saved(function(spark, docs, folder), "stage")
        after = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left = list(before)
        for row in after:
            left.remove(row)
        gone[name] = sorted((r.doc_id or 0, len(r.text or "")) for r in left)
    assert [i for i, _ in gone["quality rules"]] == [0, 0, 1001, 1002]
    found = [i for i, _ in gone["toxicity"]]
    assert {0, 1003} <= set(found) and sum(i % 4 == 0 for i in found if i < 600) >= 145 and sum(i % 4 != 0 for i in found if i < 600) <= 5
    assert [i for i, _ in gone["near duplicates"]] == [1011, 1012, 1030]
    assert [i for i, _ in gone["benchmark decontamination"]] == [1020]
    packed = stage("best-fit packing")(spark, docs, folder)
    assert packed.filter("piece = 0").count() == docs.count()


def test_run_over_documents_and_over_empty_tables(spark, tmp_path, corpus):
    _, rows, labels = corpus
    assert corpus_pipeline.run(spark, tables(spark, tmp_path / "some", rows, labels, [])).filter("piece = 0").count() >= 400
    assert corpus_pipeline.run(spark, tables(spark, tmp_path / "none", [], [], [])).count() == 0
