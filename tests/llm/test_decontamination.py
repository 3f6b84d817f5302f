"""Greedy string tiling against a plain version, and contaminated documents among made-up ones."""

from __future__ import annotations

import random

import numpy as np

from careflow.llm.decontamination import contaminated_documents, tile, without_contaminated


def plain(item, text, least):
    marked_i, marked_t, out = set(), set(), []
    for length in range(min(len(item), len(text)), least - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(text) - length + 1):
                if not marked_i & set(range(i, i + length)) and not marked_t & set(range(j, j + length)) and item[i: i + length] == text[j: j + length]:
                    out.append((i, j, length))
                    marked_i |= set(range(i, i + length))
                    marked_t |= set(range(j, j + length))
    return out


def test_tiles_match_a_plain_version():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.randint(1, 4) for _ in range(rng.randint(0, 30))]
        text = [rng.randint(1, 4) for _ in range(rng.randint(0, 20))] + item[rng.randint(0, 9):] + item[:12] + [5]
        assert tile(np.array(item, np.uint64), np.array(text, np.uint64), 4) == plain(item, text, 4), (item, text)


def test_reordered_passages_are_found_and_others_left(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    items = [[word() for _ in range(n)] for n in (30, 42, 12, 4)]
    filler = lambda n: [word() for _ in range(n)]
    a, b, c, short = items
    docs = {
        1: filler(50) + a + filler(9), 2: filler(500) + b[20:] + filler(3) + b[:20], 3: filler(90), 4: a[:15] + filler(40), 5: short * 9,
        6: [w.upper() for w in c], 7: filler(10) + a + b, 8: b[:36] + filler(2000),
    }
    rows = [(" ".join(w), i, "x") for i, w in docs.items()] + [(None, 9, "x"), ("", 10, "x"), (" ".join(docs[1]), 1, "x")]
    docs = spark.createDataFrame(rows, "text string, doc_id long, item_id string").repartition(3)
    bench = spark.createDataFrame([(i, "\t".join(w)) for i, w in enumerate(items)] + [(8, None), (None, "x"), (0, "\t".join(a))], "item_id int, text string")
    got = contaminated_documents(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, "0"), (2, "1"), (6, "2"), (7, "0"), (7, "1"), (8, "1")]
    assert {r.doc_id: r.n_tiles for r in got}[2] == 2
    assert sorted(r.doc_id for r in without_contaminated(docs, bench).collect()) == [3, 4, 5, 9, 10]
    assert contaminated_documents(docs, bench.limit(0)).count() == 0 == contaminated_documents(docs.limit(0), bench).count()


def test_texts_that_share_an_item_id_are_separate_items(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    short, long = [word() for _ in range(20)], [word() for _ in range(200)]
    docs = spark.createDataFrame([(1, " ".join(short + long[50:60]))], "doc_id long, text string")
    bench = spark.createDataFrame([("q", " ".join(short)), ("q", " ".join(long))], "item_id string, text string")
    assert [(r.doc_id, r.item_words) for r in contaminated_documents(docs, bench).collect()] == [(1, 20)]


def test_common_phrases_of_items_do_not_hide_or_find_documents(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    phrase = "which of the following statements is true".split()
    items = [phrase + [word() for _ in range(n)] for n in range(8, 60)]
    docs = [(i, " ".join([word(), *item, word()])) for i, item in enumerate(items)]
    docs += [(100 + i, " ".join([*phrase, *(word() for _ in range(90))])) for i in range(40)]
    got = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(str(i), " ".join(x)) for i, x in enumerate(items)], "item_id string, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == sorted((i, str(i)) for i in range(len(items)))
