"""Toxicity scores from bags of subwords.

A word is the mean of the vectors of its character n-grams, so a spelling never seen in training
shares vectors with those that were. A run of words is the mean of its words, and a linear softmax turns
it into a probability. Vectors and softmax are trained together in numpy, on a bounded sample of the labelled
documents. A document scores as its most toxic run, so a few words count in a long text as in a short one;
training picks each document's run in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.words import Words, mix, slices, words

GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 4
RUN = 24
SAMPLE = {1: 1000, 0: 2400}  # documents of each label that are learnt from, at most
SAMPLE_CHARS = {1: 2_500_000, 0: 5_000_000}  # and about so many characters in all; documents of any length count
STEPS = 70
WHOLE_STEPS = 4  # first steps, which take whole documents
RATE = 0.5
FOLDS = 5

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Model:
    """For each n-gram bucket what it adds to the log odds of label 1; their bias; the log odds of a text without words."""

    weight: np.ndarray
    bias: float
    empty: float


def held_out(doc_id="doc_id"):
    """Documents whose labels are never learnt from: a fifth, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``, by a model learnt from ``labels``.

    ``labels`` has doc_id and toxic (0 or 1; null is left out; of two labels for one document, either may count). At most SAMPLE documents of
    each label and SAMPLE_CHARS of their characters are learnt from, whatever their lengths. A text without letters or digits (null,
    empty) scores as the share of label 1 among the documents learnt from. With no label 1 or no label 0 to learn from, every score is 0.
    """
    return scored_by(learn(docs, labels), docs)


def scored_by(model: Model, docs: DataFrame) -> DataFrame:
    """The scores of ``toxicity_scores`` by a model learnt before; texts are scored alike whatever their ids."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.mapInArrow(lambda batches: _score(batches, shared.value), "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of the labelled documents, chosen by a hash of their ids."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter(~held_out())
    chosen = {r.doc_id: r.toxic for toxic in (0, 1)
              for r in known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE[toxic]).collect()}
    sizes = docs.filter(F.col("doc_id").isin(list(chosen))).groupBy("doc_id").agg(F.max(F.length("text")).alias("size")).dropna().collect() if chosen else []
    fit = [i for toxic in (0, 1) for i in _fitting({r.doc_id: r.size for r in sizes if chosen[r.doc_id] == toxic}, SAMPLE_CHARS[toxic])]
    rows = docs.filter(F.col("doc_id").isin(fit) & F.col("text").isNotNull()).collect() if fit else []
    rows = sorted(rows, key=lambda r: (r.doc_id, r.text))
    label = np.array([chosen[r.doc_id] for r in rows])
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), -np.inf, -np.inf)
    text = pc.utf8_lower(pa.array([r.text for r in rows], pa.large_string()))
    del rows
    (_, data, offsets), = slices(text, max_bytes=1 << 40)
    return train(_split(data, offsets), label)


def _fitting(sizes: dict[int, int], room: int) -> list[int]:
    """Documents in a random order, as long as they fit; the shortest one if none does."""
    out = []
    for doc_id in np.random.default_rng(1).permutation(sorted(sizes)).tolist():
        if sizes[doc_id] <= room:
            out.append(doc_id)
            room -= sizes[doc_id]
    return out or sorted(sizes, key=sizes.get)[:1]


def train(w: Words, label: np.ndarray) -> Model:
    """Fit n-gram vectors and the softmax together: each step takes every document's most toxic run so far."""
    rng = np.random.default_rng(0)
    _, first, word = np.unique(w.hash, return_index=True, return_inverse=True)
    bucket, begin = subwords(w, first)
    size = np.diff(np.append(begin, len(bucket)))
    vector = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.zeros(2)
    squares = [np.full(x.shape, 1e-6) for x in (vector, softmax, bias)]
    share = 0.5 / np.bincount(label)[label]  # both labels weigh the same
    for step in range(STEPS):
        low, high = _best_runs(w, (np.add.reduceat((vector @ (softmax[:, 1] - softmax[:, 0]))[bucket], begin) / size)[word],
                               run=RUN if step >= WHOLE_STEPS else 1 << 40)
        n = high - low
        doc = np.repeat(np.arange(len(label)), n)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        used, own = np.unique(word[place], return_inverse=True)
        many = size[used]
        start = np.cumsum(many) - many
        gram = bucket if len(used) == len(size) else bucket[np.arange(many.sum()) + np.repeat(begin[used] - start, many)]
        per_word = np.stack([np.add.reduceat(vector[:, d][gram], start) for d in range(DIMENSIONS)], 1) / many[:, None]
        mean = np.stack([np.bincount(doc, per_word[own, d], len(label)) for d in range(DIMENSIONS)], 1) / np.maximum(n, 1)[:, None]
        z = mean @ softmax + bias
        z = np.exp(z - z.max(1, keepdims=True))
        error = (z / z.sum(1, keepdims=True) - np.eye(2)[label]) * share[:, None]
        back = error @ softmax.T / np.maximum(n, 1)[:, None]
        to_word = np.stack([np.bincount(own, back[doc, d], len(used)) for d in range(DIMENSIONS)], 1) / many[:, None]
        to_vector = np.stack([np.bincount(gram, np.repeat(to_word[:, d], many), BUCKETS) for d in range(DIMENSIONS)], 1)
        for x, gradient, seen in zip((vector, softmax, bias), (to_vector, mean.T @ error, error.sum(0)), squares):
            seen += gradient**2
            x -= RATE * gradient / np.sqrt(seen)
    return Model((vector @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]), float(np.log(label.sum() / (label == 0).sum())))


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of lower-case texts; a word said several times running counts once."""
    w = words(data, offsets, lower=False, separators=_BETWEEN)
    new = np.ones(len(w.hash) + 1, bool)
    new[1:-1] = w.hash[1:] != w.hash[:-1]
    new[w.first] = True
    before = np.concatenate([[0], np.cumsum(new[:-1])])
    return Words(w.hash[new[:-1]], w.start[new[:-1]], w.end[new[:-1]], before[w.first], data)


def subwords(w: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the chosen words, the word's ends included, and where each word's begin."""
    spelt = b" " + b" ".join(w.data[w.start[i]: w.end[i]].tobytes() for i in chosen) + b" "
    code = np.frombuffer(spelt.decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.concatenate([[0], np.cumsum(code == 32)])
    found, of = [], []
    for n in GRAMS:
        at = np.arange(max(len(code) - n + 1, 0))
        at = at[ends[at + n - 1] == ends[at + 1]]  # no end of a word but at the edges
        hashed = np.full(len(at), n, np.uint64)
        for k in range(n):
            hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + code[at + k]
        found.append((mix(hashed) % np.uint64(BUCKETS)).astype(np.int32))
        of.append((ends[at + 1] - 1).astype(np.int32))
    of, found = np.concatenate(of), np.concatenate(found)
    order = np.argsort(of, kind="stable")
    return found[order], np.searchsorted(of[order], np.arange(len(chosen)))


def _best_runs(w: Words, value: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each text's run with the highest mean; runs overlap by half, short texts are one run."""
    total = np.concatenate([[0], np.cumsum(value, dtype=np.float64)])
    n = np.diff(w.first)
    runs = np.maximum(1, -(-(n - run) // (run // 2)) + 1)
    doc = np.repeat(np.arange(len(n)), runs)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs)
    high = np.minimum(w.first[doc] + turn * (run // 2) + run, w.first[doc + 1])
    low = np.maximum(high - run, w.first[doc])
    mean = (total[high] - total[low]) / np.maximum(high - low, 1)
    best = np.lexsort((-turn, mean, doc))[np.cumsum(runs) - 1]
    return low[best], high[best]


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(pc.utf8_lower(batch.column("text"))):
            w = _split(data, offsets)
            odds = np.full(len(w), model.empty)
            if len(w.hash):
                _, first, word = np.unique(w.hash, return_index=True, return_inverse=True)
                bucket, begin = subwords(w, first)
                value = (np.add.reduceat(model.weight[bucket], begin) / np.diff(np.append(begin, len(bucket))))[word]
                low, high = _best_runs(w, value)
                total = np.concatenate([[0], np.cumsum(value, dtype=np.float64)])
                odds = np.where(high > low, (total[high] - total[low]) / np.maximum(high - low, 1) + model.bias, model.empty)
            with np.errstate(over="ignore"):
                score = 1 / (1 + np.exp(-odds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(w)), pa.array(score)], ["doc_id", "score"])
