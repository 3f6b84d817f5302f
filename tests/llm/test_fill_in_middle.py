"""Fill-in-the-middle outputs against a plain version on whole strings. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from careflow.llm import fill_in_middle
from careflow.llm.fill_in_middle import digested, training_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return (doc_id, len(units), "plain", None, None, sha(text), sha(text)), text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return (doc_id, len(units), form, len(p), len(m), sha(out), sha(text)), out


def corpus():
    rng = random.Random(3)
    texts = [None, "", " ", "a", " a", "a ", "\t\n", "é" * 50, "<P>", "a <M> b", "<P", "< P>", "x y  z\x1f q", "\x0b\x0c\r", "🙂 🙂"]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "é", "🙂", " ", "\n", "<", "P>", "word"]) for _ in range(rng.choice((3, 10, 60, 900)))))
    rows = [(i - 9, t) for i, t in enumerate(texts)]
    return rows + rows[20:25] + rows[20:22] + [(12, "another text under this id"), (None, "text without id"), (None, None)]


@pytest.mark.parametrize("piece_bytes", [1 << 14, 7])
def test_outputs_match_plain_version(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(fill_in_middle, "PIECE_BYTES", piece_bytes)
    rows = corpus()
    df = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, form string").repartition(5)
    assert Counter(map(tuple, digested(df).collect())) == Counter(expected(*r)[0] for r in rows)
    assert Counter((r.doc_id, r.output) for r in training_texts(df).collect()) == Counter((i, expected(i, t)[1]) for i, t in rows)


def test_one_shuffle_carries_output_and_restoration(spark):
    plan = digested(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_empty_table(spark):
    assert digested(spark.createDataFrame([], "doc_id long, text string")).count() == 0
