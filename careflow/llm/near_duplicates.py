"""Exact similarity join of documents on word shingles, by PartEnum signatures.

Two documents link when the Jaccard similarity of their sets of distinct five-word shingles
is at least 0.8. Sets are put in bands of similar size. Within a band, similar sets differ in
at most k shingles, so when the shingle domain is cut into more than k parts, at least one part
holds the same shingles in both. Parts come in groups, and the signatures of a set are
its contents in every subset of parts that a group of so few differences must leave equal
(here groups of two parts with one difference, so subsets of one). Similar sets thus share a signature;
whoever shares one is compared exactly. (Arasu, Ganti, Kaushik: "Efficient Exact Set-Similarity Joins".)

Three additions keep the work in proportion to the texts and the result exact:

* Shingles found in many documents (licence lines, shared passages) are left out of the
  signatures. That never adds differences. A set whose remaining shingles don't fill more than
  k parts adds signatures from a finer cut, then from all its shingles. Of two similar sets, the
  one that stops first has filled enough parts, and the other has signatures of the same cut.
* Equal sets are one class and are compared once.
* All that share a signature are listed under its smallest document, and compared there in
  chunks of bounded size. In a list of many chunks, only documents that are not yet connected
  with that smallest one are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.sieve import Sieve
from careflow.llm.words import mix, shingle_sets, slices, words
from careflow.operators.components import connected_components
from careflow.session import saved

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COMMON_SHARE = 2000  # a shingle is common if more than one document in so many has it
CHUNK = 1024  # documents compared in one task at a time; longer lists are sent once for each chunk
CHUNK_BYTES = 32 << 20  # bytes of their texts, on average over a list's chunks
_COUNTED = 2_000_000  # shingles counted together before their repeats are sent on


def _band_tops() -> np.ndarray:
    """The largest set size of each band; a similar set is in the same band or the next one."""
    tops, low = [], 1
    while low < 1 << 40:
        tops.append(low * 100 // SIMILAR_PERCENT)
        low = tops[-1] + 1
    return np.array(tops)


BAND_TOPS = _band_tops()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links. A text without words (null,
    empty, white space) has an empty set and is linked with nothing; so is a row without doc_id, whose
    component_id is null. Columns other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seen = saved(_few_partitions(docs).mapInArrow(_describe, "doc_id long, n_shingles long, a long, b long, n long"), "sets")
    sets = seen.filter("n is null").drop("n")
    common = _common_shingles(seen, sets)
    first = sets.filter("n_shingles > 0").groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    classes = saved(sets.join(first, ["a", "b"], "left").select("doc_id", "n_shingles", "first"), "classes")

    links = _links(docs, classes, common)
    found = connected_components(links, "left", "right")
    return classes.join(found, classes["first"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"))


def _few_partitions(docs: DataFrame) -> DataFrame:
    """Join small partitions, so that repeats of a shingle meet in one task's counts."""
    n = docs.rdd.getNumPartitions()
    return docs.coalesce(max(n // 16, min(n, docs.sparkSession.sparkContext.defaultParallelism * 2)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the size and a 128-bit digest of its set; besides, shingles with their number of documents in the task."""
    kept, size = [], 0

    def repeats() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(kept or [np.zeros(0, np.uint64)]), return_counts=True)
        none = pa.nulls(int((n > 1).sum()), pa.int64())
        return _batch(none, none, found[n > 1].view(np.int64), none, n[n > 1])

    for batch in batches:
        ids, at = batch.column("doc_id"), 0
        for _, data, offsets in slices(batch.column("text")):
            sets = list(shingle_sets(words(data, offsets, lower=True), SHINGLE_WORDS))
            with np.errstate(over="ignore"):
                digests = np.array([(np.add.reduce(mix(s)), np.bitwise_xor.reduce(mix(s * np.uint64(3)))) for s in sets], np.uint64)
            yield _batch(ids.slice(at, len(sets)), [len(s) for s in sets], digests[:, 0].view(np.int64) if len(sets) else [],
                         np.ascontiguousarray(digests[:, 1]).view(np.int64), pa.nulls(len(sets), pa.int64()))
            at += len(sets)
            kept += sets
            size += sum(map(len, sets))
            if size > _COUNTED:
                yield repeats()
                kept, size = [], 0
    yield repeats()


def _batch(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns],
                                      ["doc_id", "n_shingles", "a", "b", "n"])


def _common_shingles(seen: DataFrame, sets: DataFrame) -> np.ndarray:
    """Shingles of more than one document in COMMON_SHARE.

    At most COMMON_SHARE times the mean set size, whatever the number of documents. Which are found only changes
    how fast the join is, not its result.
    """
    least = max(10, sets.count() // COMMON_SHARE)
    found = seen.filter("n is not null").groupBy("a").agg(F.sum("n").alias("n")).filter(F.col("n") > least).select("a")
    return np.sort(np.array([r.a for r in found.toLocalIterator()], np.int64).view(np.uint64))


def _links(docs: DataFrame, classes: DataFrame, common: np.ndarray) -> DataFrame:
    """``(left, right)``: links that connect all classes of equal sets which links connect."""
    shared_common = docs.sparkSession.sparkContext.broadcast(common)
    signed = docs.filter("doc_id is not null").mapInArrow(lambda batches: _sign(batches, shared_common.value), "signature long, doc_id long")
    of = classes.select("doc_id", "first")
    listed = (_met(signed).join(of, "doc_id").select("head", F.col("first").alias("member"))
              .join(of.withColumnRenamed("doc_id", "head"), "head").select(F.col("first").alias("head"), "member"))
    return links_in_lists(docs, listed, SHINGLE_WORDS)


def links_in_lists(docs: DataFrame, listed: DataFrame, shingle_words: int) -> DataFrame:
    """``(left, right)``: links that connect all documents which links within the lists connect, confirmed on whole sets.

    ``listed`` has (head, member): each document of a list beside the one that names it. ``docs`` has doc_id and text.
    """
    listed = saved(listed.filter("head <> member").distinct(), "listed")
    sieve = Sieve.of(listed.select("head").union(listed.select("member")), "head")
    texts = saved(sieve.keep(docs, "doc_id").mapInArrow(_pack, "doc_id long, packed binary, size long"), "texts")
    listed = listed.join(texts.select(F.col("doc_id").alias("member"), "size"), "member")
    needed = F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("size") / CHUNK_BYTES))
    chunks = saved(listed.groupBy("head").agg(needed.alias("chunks")), "chunks")
    listed = saved(listed.join(chunks, "head"), "chunked")
    place = lambda n: F.pmod(F.xxhash64("member"), F.col(n))
    every = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    near = saved(_compare(listed.select("head", place("chunks").alias("i"), F.lit(0).alias("j"), "member").union(
        chunks.select("head", every.alias("i"), F.lit(0), "head")), texts, shingle_words), "links")

    large = listed.filter("chunks > 1")
    if large.isEmpty():
        return near
    found = connected_components(near, "left", "right")
    label = lambda df, c: df.join(found.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in")), c, "left")
    apart = label(label(large, "member"), "head").filter("not member_in <=> head_in or member_in is null").select("head", "chunks", "member", "size")
    pieces = apart.groupBy("head").agg(needed.alias("pieces"))
    apart = apart.join(pieces, "head").select("head", place("pieces").alias("i"), every.alias("j"), "member")
    rest = large.join(pieces, "head").select(
        "head", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("i"), place("chunks").alias("j"), "member")
    return near.union(_compare(apart.union(rest).distinct(), texts, shingle_words))


def _met(signed: DataFrame) -> DataFrame:
    """``(head, doc_id)``: each document with the smallest one of each of its signatures.

    The signatures are shuffled once and stream past in order. A frequent one is a stream of short rows in one task, and takes no memory.
    """
    dealt = signed.repartition("signature").sortWithinPartitions("signature", "doc_id")
    return dealt.mapInArrow(_heads, "head long, doc_id long").distinct()


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, head = None, 0
    for batch in batches:
        signature, doc = (batch.column(c).to_numpy() for c in ("signature", "doc_id"))
        if not len(doc):
            continue
        begins = np.append(signature[0] != last, signature[1:] != signature[:-1])
        group = np.cumsum(begins)
        heads = np.append(head, doc[begins])[group]
        last, head = signature[-1], heads[-1]
        met = heads != doc
        yield pa.RecordBatch.from_arrays([pa.array(heads[met]), pa.array(doc[met])], ["head", "doc_id"])


def _compare(tasks: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Links between the members of each task (head, i, j); as many as it takes to connect them."""
    return (tasks.join(texts, tasks["member"] == texts["doc_id"]).select("head", "i", "j", "doc_id", "packed")
            .groupBy("head", "i", "j").applyInArrow(lambda table: _compare_all(table, shingle_words), "left long, right long"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts, which are shuffled once for each list that they are in."""
    pack = zstandard.ZstdCompressor()
    for batch in batches:
        packed = [pack.compress((t.as_py() or "").encode()) for t in batch.column("text")]
        size = pc.cast(pc.binary_length(batch.column("text")), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary()), size], ["doc_id", "packed", "size"])


def _sign(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The signatures of each distinct set of the task."""
    done: set[bytes] = set()
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for row, data, offsets in slices(batch.column("text")):
            sets, own = [], []
            for i, s in enumerate(shingle_sets(words(data, offsets, lower=True), SHINGLE_WORDS)):
                key = np.append(np.add.reduce(mix(s)), np.bitwise_xor.reduce(s)).tobytes()
                if len(s) and key not in done:
                    done.add(key)
                    sets.append(s)
                    own.append(ids[row + i])
            if sets:
                found, doc = signatures(sets, common)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.array(own, np.int64)[doc])], ["signature", "doc_id"])


def signatures(sets: list[np.ndarray], common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of the sets, and the index of each one's set."""
    size = np.array([len(s) for s in sets])
    item, own = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    at = np.minimum(np.searchsorted(common, item), max(len(common) - 1, 0))
    rare = common[at] != item if len(common) else np.ones(len(item), bool)
    band = np.searchsorted(BAND_TOPS, size)
    out, of = [], []
    for step in (0, 1):  # pairs within the band, and pairs with the next one
        left, cut = np.arange(len(sets)), 0
        while len(left):
            use = np.isin(own, left) & (rare if cut < 2 else True)
            found, doc, filled = _cut(item[use], np.searchsorted(left, own[use]), band[left] + step, cut)
            out.append(found)
            of.append(left[doc])
            left, cut = left[~filled], cut + 1
    return np.concatenate(out), np.concatenate(of)


def _cut(item: np.ndarray, own: np.ndarray, band: np.ndarray, cut: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures by one way to cut the domain; whether each set fills more parts than a similar one can differ in."""
    differ = 2 * BAND_TOPS[band] * (100 - SIMILAR_PERCENT) // (100 + SIMILAR_PERCENT)
    finer = 8 if cut == 1 else 1.1 + 0.2 * max(cut - 2, 0)
    parts = np.ceil(finer * differ).astype(np.int64) + 1
    base = np.concatenate([[0], np.cumsum(parts)])
    hashed = mix(item + np.uint64(7919 * cut))
    part = base[own] + ((hashed >> np.uint64(32)) * parts[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    content = np.zeros(base[-1], np.uint64)
    np.add.at(content, part, mix(hashed))
    full = np.bincount(part, minlength=base[-1]) > 0
    filled = np.add.reduceat(full, base[:-1], dtype=np.int64) > differ
    slot = np.flatnonzero(full)
    doc = np.searchsorted(base, slot, "right") - 1
    place = mix((slot - base[doc]).astype(np.uint64) + (band[doc].astype(np.uint64) << np.uint64(48)) + np.uint64(cut << 40))
    return (mix(content[slot] + place) >> np.uint64(16)).view(np.int64), doc, filled


def _compare_all(table: pa.Table, shingle_words: int) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    _, once = np.unique(ids, return_index=True)
    table, ids = table.take(once), ids[once]
    unpack = zstandard.ZstdDecompressor()
    sets, texts, size = [], [], 0
    for k, packed in enumerate(table.column("packed"), 1):  # small texts together, large ones alone
        texts.append(unpack.decompress(packed.as_py()))
        size += len(texts[-1])
        if size > 1 << 20 or k == len(ids):
            for _, data, offsets in slices(pa.array(texts, pa.binary()).cast(pa.string())):
                sets += shingle_sets(words(data, offsets, lower=True), shingle_words)
            texts, size = [], 0
    left, right = similar_pairs(sets)
    return pa.table({"left": ids[left], "right": ids[right]}, pa.schema([("left", pa.int64()), ("right", pa.int64())]))


def similar_pairs(sets: list[np.ndarray], columns: int = 1 << 13) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets which links connect: each set with the first set it reaches."""
    size = np.array([len(s) for s in sets])
    item, n = np.unique(np.concatenate(sets), return_counts=True)
    item = item[n > 1]
    both = np.zeros((len(sets), len(sets)))
    for k in range(0, len(item), columns):
        some = item[k: k + columns]
        has = np.zeros((len(sets), len(some)), np.float32)
        for i, s in enumerate(sets):
            s = s[np.searchsorted(s, some[0]): np.searchsorted(s, some[-1], "right")]
            at = np.searchsorted(some, s)
            has[i, at[some[at] == s]] = 1
        both += has @ has.T
    links = 100 * both >= SIMILAR_PERCENT * (size[:, None] + size[None, :] - both)
    links &= (size[:, None] > 0) & (size[None, :] > 0)
    todo, left, right = set(range(len(sets))), [], []
    while todo:
        reach = [todo.pop()]
        while reach:
            i = reach.pop()
            for j in np.flatnonzero(links[i]):
                if j in todo:
                    todo.remove(j)
                    reach.append(j)
                    left.append(i)
                    right.append(j)
    return np.array(left, int), np.array(right, int)
