"""Near duplicates by an inverted join of MinHash signatures, confirmed on whole shingle sets.

A signature has one number for each of COORDINATES hash functions: the least hash of the set's word pairs. Two sets
agree in a coordinate with the probability of their Jaccard similarity. Sets that are at least 80% alike agree
in at least MATCHES coordinates but for one pair in ten million.

Documents are posted under (coordinate, value) pairs, and those that meet there have their agreements counted.

* Prefix: whoever agrees in MATCHES coordinates also agrees in one of the first COORDINATES - MATCHES + 1 of any order that both
  keep. So only those are posted, rare pairs first, which leaves out word pairs that many documents have.
* Skipping: once a document has more than WIDE matches in a posting list, the whole list stands under it and is not merged any further.
  So a group of copies costs a few rows for each document, not one for each pair.

Sets that are equal count as one. Whoever is listed together is compared on whole sets, in chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.near_duplicates import links_in_lists
from careflow.llm.words import mix, shingle_sets, slices, words
from careflow.operators.components import connected_components
from careflow.session import saved

SHINGLE_WORDS = 2
COORDINATES = 32
MATCHES = 12
WIDE = 64  # matches of one document in a posting list, beyond which it lists all others
SMALL = 8  # documents of a posting list that is counted in full
COMMON_SHARE = 2000  # a pair is common if more than one set in so many has it; there are at most COORDINATES times as many
_BLOCK = 1024  # signatures counted against others at a time

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def minhash_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, and that document is kept. A text without words (null, empty, white
    space) has an empty set and is linked with nothing. A row without doc_id has no component and is kept. Columns other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = saved(docs.mapInArrow(_describe, "doc_id long, n_shingles long, a long, b long, least binary"), "sets")
    first = sets.filter("n_shingles > 0").groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    classes = saved(sets.join(first, ["a", "b"], "left").select("doc_id", "n_shingles", "first", F.when(F.expr("doc_id = first"), F.col("least")).alias("least")), "classes")

    links = links_in_lists(docs, _listed(classes.filter("least is not null").select("doc_id", "least")), SHINGLE_WORDS)
    found = connected_components(links, "left", "right")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return classes.join(found, classes["first"] == found["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the size, a 128-bit digest and the signature of its set."""
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            sets = list(shingle_sets(words(data, offsets, lower=True), SHINGLE_WORDS))
            size = np.array([len(s) for s in sets])
            least = np.zeros((len(sets), COORDINATES), np.uint64)
            digest = np.zeros((2, len(sets)), np.uint64)
            some = np.flatnonzero(size)
            if len(some):
                item, begin = np.concatenate(sets), (np.cumsum(size) - size)[some]
                digest[0, some] = np.add.reduceat(mix(item), begin)
                digest[1, some] = np.bitwise_xor.reduceat(mix(item * np.uint64(3)), begin)
                for i, factor in enumerate(_FACTORS):
                    least[some, i] = np.minimum.reduceat(item * factor, begin)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(sets)), pa.array(size, pa.int64()), *(pa.array(d.view(np.int64)) for d in digest), _binary(least)],
                ["doc_id", "n_shingles", "a", "b", "least"])


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as the bytes of one value."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(0, (len(rows) + 1) * width, width, dtype=np.int32).tobytes()), pa.py_buffer(rows.tobytes())])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The reverse of ``_binary``."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """One number for each (coordinate, value) of each document."""
    return mix(_matrix(batch.column("least"), np.uint64) + _PLACES)


def _common_pairs(signed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Common (coordinate, value) pairs and how common they are. Which are found changes how fast the join is, not its result."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(_pairs(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1], pa.int64())], ["pair", "n"])

    least = max(10, signed.count() // COMMON_SHARE)
    rows = signed.mapInArrow(repeats, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") > least)
    found = np.array([(r.pair, r.n) for r in rows.toLocalIterator()], np.int64).reshape(-1, 2)
    found = found[np.argsort(found[:, 0].view(np.uint64))] if len(found) else found
    return np.ascontiguousarray(found[:, 0]).view(np.uint64), found[:, 1]


def _listed(signed: DataFrame) -> DataFrame:
    """``(head, member)``: lists in which any two signatures that agree in MATCHES coordinates stand together."""
    common = signed.sparkSession.sparkContext.broadcast(_common_pairs(signed))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = common.value
        for batch in batches:
            pair = _pairs(batch)
            often = np.zeros(pair.shape, np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                often = np.where(known[at] == pair, times[at], 0)
            order = np.lexsort((pair, often), axis=1)[:, : COORDINATES - MATCHES + 1]
            n, chosen = order.shape[1], np.take_along_axis(pair, order, 1)
            doc = np.repeat(batch.column("doc_id").to_numpy(), n)
            short = _binary(np.repeat((pair >> np.uint64(56)).astype(np.uint8), n, axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(chosen.ravel().view(np.int64)), pa.array(doc), short], ["pair", "doc_id", "short"])

    posted = signed.mapInArrow(post, "pair long, doc_id long, short binary")
    return posted.repartition("pair").sortWithinPartitions("pair", "doc_id").mapInArrow(_merge, "head long, member long")


class _Leaders:
    """The documents of one long posting list that later ones are counted against, until one of them leads all the rest."""

    def __init__(self):
        self.doc, self.short, self.met = np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.uint8), np.zeros(0, np.int64)
        self.head: int | None = None

    def add(self, doc: np.ndarray, short: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count a further block of the list; yields heads and members."""
        if self.head is None:
            for i in range(0, len(self.doc), _BLOCK):
                a, b = np.nonzero(agreements(self.short[i: i + _BLOCK], short) >= MATCHES)
                self.met[i: i + _BLOCK] += np.bincount(a, minlength=len(self.met[i: i + _BLOCK]))
                yield self.doc[i + a], doc[b]
            for i in range(len(doc)):
                near = doc[i + 1:][agreements(short[i: i + 1], short[i + 1:])[0] >= MATCHES]
                self.doc, self.short, self.met = np.append(self.doc, doc[i]), np.vstack([self.short, short[i]]), np.append(self.met, len(near))
                if len(near) > WIDE:
                    break
                yield np.full(len(near), doc[i]), near
            if self.met.max() > WIDE:
                self.head = self.doc[self.met.argmax()]
                doc = np.append(self.doc, doc[i + 1:])
        if self.head is not None:
            yield np.full(len(doc), self.head), doc


def agreements(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many coordinates each signature of ``a`` agrees with each of ``b``."""
    found = np.zeros((len(a), len(b)), np.uint8)
    for i in range(COORDINATES):
        found += a[:, i, None] == b[None, :, i]
    return found


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count agreements list by list, as the sorted postings pass."""
    last, leaders = None, _Leaders()
    for batch in batches:
        pair, doc = batch.column("pair").to_numpy(), batch.column("doc_id").to_numpy()
        if not len(pair):
            continue
        short = _matrix(batch.column("short"), np.uint8)
        begin = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        end = np.append(begin[1:], len(pair))
        small = (end - begin <= SMALL) & (end < len(pair)) & (pair[begin] != last)
        found = [*_all_pairs(np.repeat(begin, end - begin), np.repeat(small, end - begin), doc, short)]
        for low, high in zip(begin[~small].tolist(), end[~small].tolist()):
            if pair[low] != last:
                leaders = _Leaders()
            for i in range(low, high, _BLOCK):
                found += leaders.add(doc[i: min(i + _BLOCK, high)], short[i: min(i + _BLOCK, high)])
        last = pair[-1]
        heads, members = (np.concatenate([x[k] for x in found] or [[]]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(heads, pa.int64()), pa.array(members, pa.int64())], ["head", "member"])


def _all_pairs(group: np.ndarray, small: np.ndarray, doc: np.ndarray, short: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Matches within all small groups at once: of neighbours in the order, then of those two apart, and so on."""
    for apart in range(1, SMALL):
        i = np.flatnonzero(small[:-apart] & (group[:-apart] == group[apart:]))
        i = i[(short[i] == short[i + apart]).sum(1) >= MATCHES]
        yield doc[i], doc[i + apart]


