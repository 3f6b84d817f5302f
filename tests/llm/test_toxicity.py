"""Toxicity scores on held-out, made-up texts, with spellings that training never saw."""

from __future__ import annotations

import random

from careflow.llm.toxicity import toxicity_scores


def test_unseen_spellings_in_held_out_texts_are_found(spark):
    rng = random.Random(8)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows, labels = [], []
    for i in range(2400):
        text = [word() for _ in range(rng.choice((8, 40, 300)))]
        toxic = int(i % 4 == 0)
        if toxic:
            for _ in range(2):
                text.insert(rng.randrange(len(text)), "zwovvex" + rng.choice("qwxjy") + rng.choice(syllables) + rng.choice("!., "))
        rows.append((i, " ".join(text), 0.5))
        labels.append((i, toxic))
    rows += [(5000, None, 0.5), (5001, "", 0.5), (5002, "?!", 0.5), (5003, "la " * 30000, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    got = {r.doc_id: r for r in toxicity_scores(docs, spark.createDataFrame(labels + [(5003, None)], "doc_id long, toxic int")).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    test = [i for i, _ in labels if got[i].held_out]
    assert 380 < len(test) < 580
    assert sum(got[i].predicted == labels[i][1] for i in test) >= 0.97 * len(test)
    assert not any(got[i].predicted for i in range(5000, 5004))


def test_long_documents_alone_give_a_working_model(spark):
    rng = random.Random(2)
    known = ["".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(330):
        text = rng.choices(known, k=8500)
        if i % 3 == 0:
            for at in rng.sample(range(8500), 60):
                text[at] = rng.choice(("zwovvex", "zwovvexy", "xzwovvex"))
        rows.append((i, " ".join(text)))
    assert min(len(t) for _, t in rows) > 50_000
    got = toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                          spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id long, toxic int")).collect()
    test = [r for r in got if r.held_out]
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in test) >= 0.9 * len(test)


def test_without_both_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(docs, none).collect()] == [0.0, 0.0]
    assert toxicity_scores(docs.limit(0), none).count() == 0
