"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item are compared when they share a run of words long enough to be a tile.
Tiling marks the longest match between the two first, then the longest among the words
not yet marked, and so on; marked words are not used again, so reordered passages are still covered. Matches
are found with running Karp-Rabin hashes. A document is contaminated when its tiles cover enough of an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.sieve import Sieve
from careflow.llm.words import slices, windows, words
from careflow.session import saved

TILE_WORDS = 5
COVERED_PERCENT = 80
COMMON_ITEMS = 10  # items that share a seed, from which it may be left out of the search

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_MATCH = "doc_id long, item_id string, n_tiles int, covered_words int, item_words int, coverage double"


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per contaminated document and item: ``doc_id, item_id, n_tiles, covered_words, item_words, coverage``.

    Words are compared with A-Z in lower case. Items of fewer than five words, null or empty texts and rows without
    an id match nothing. Repeated rows give one match.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").alias("item_text")).filter("item_id is not null")
    items = items.distinct().withColumn("text_key", F.xxhash64("item_text"))
    item_seeds = saved(_telling_seeds(items.mapInArrow(_item_seeds, "item_id string, text_key long, seed long, times int, seeds int")), "seeds")
    sieve = Sieve.of(item_seeds, "seed")
    doc_seeds = saved(docs.mapInArrow(lambda batches: _doc_seeds(batches, sieve), "doc_id long, seed long"), "met")
    met = doc_seeds.join(item_seeds, "seed").groupBy("doc_id", "item_id", "text_key").agg(F.count("*").alias("shared"), F.max("least").alias("least"))
    pairs = saved(met.filter("shared >= least").select("doc_id", "item_id", "text_key"), "pairs")
    texts = Sieve.of(pairs, "doc_id").keep(docs, "doc_id")
    both = pairs.join(items, ["item_id", "text_key"]).join(texts, "doc_id")
    return both.select("doc_id", "item_id", "text", "item_text").mapInArrow(_tile_pairs, _MATCH).distinct()


def _telling_seeds(seeds: DataFrame) -> DataFrame:
    """The seeds by which each item is looked up, and how many of them a match has at ``least``.

    Every tile of n words holds n - 4 seeds, so tiles that cover enough of an item hold a known number of its seeds. Up to half that number
    can be left out of the search: the commonest ones, such as "which of the following is", which would meet a great many documents.
    """
    needed = F.ceil((COVERED_PERCENT * (F.col("seeds") + TILE_WORDS - 1)) / (100 * TILE_WORDS))
    items = F.count("*").over(Window.partitionBy("seed"))
    before = Window.partitionBy("item_id", "text_key").orderBy(F.desc("items"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    ranked = seeds.withColumn("needed", needed).withColumn("items", items).withColumn("before", F.sum("times").over(before))
    common = (F.col("items") > COMMON_ITEMS) & (2 * F.col("before") <= F.col("needed"))
    left_out = F.coalesce(F.sum(F.when(common, F.col("times"))).over(Window.partitionBy("item_id", "text_key")), F.lit(0))
    return ranked.withColumn("least", F.col("needed") - left_out).filter(~common).select("item_id", "text_key", "seed", "least")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated documents."""
    return docs.join(contaminated_documents(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column("item_text")):
            w = words(data, offsets, lower=True)
            seed, at = windows(w, TILE_WORDS)
            of = np.searchsorted(w.first, at, "right") - 1
            _, once, times = np.unique(np.stack([of.astype(np.uint64), seed]), axis=1, return_index=True, return_counts=True)
            n, own = np.maximum(np.diff(w.first) - TILE_WORDS + 1, 0), pa.array(row + of[once])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(own), batch.column("text_key").take(own), pa.array(seed[once].view(np.int64)),
                 pa.array(times.astype(np.int32)), pa.array(n[of[once]].astype(np.int32))], ["item_id", "text_key", "seed", "times", "seeds"])


def _doc_seeds(batches: Iterator[pa.RecordBatch], sieve: Sieve) -> Iterator[pa.RecordBatch]:
    """The runs of each document that may be in an item; repeats too, so that their number bounds what tiles can cover."""
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            w = words(data, offsets, lower=True)
            seed, at = windows(w, TILE_WORDS)
            known = sieve.has(seed)
            seed, of = seed[known], np.searchsorted(w.first, at[known], "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row + of)), pa.array(seed.view(np.int64))], ["doc_id", "seed"])


def _tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, items = batch.column("doc_id").to_pylist(), batch.column("item_id").to_pylist()
        item_words = [x for _, d, o in slices(batch.column("item_text")) for x in _by_text(words(d, o, lower=True))]
        rows, row = [], 0
        for _, data, offsets in slices(batch.column("text")):
            for text in _by_text(words(data, offsets, lower=True)):
                item = item_words[row]
                tiles = tile(item, text)
                covered = sum(n for _, _, n in tiles)
                if len(item) and 100 * covered >= COVERED_PERCENT * len(item):
                    rows.append((ids[row], items[row], len(tiles), covered, len(item), covered / len(item)))
                row += 1
        if rows:
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             ["doc_id", "item_id", "n_tiles", "covered_words", "item_words", "coverage"])


def _by_text(w) -> list[np.ndarray]:
    return [w.hash[a:b] for a, b in zip(w.first[:-1], w.first[1:])]


def tile(item: np.ndarray, text: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (place in the item, place in the text, words), the longest first; ties by place in the item, then the text.

    For each length, from the longest possible, the running hashes of the item's unmarked runs are looked up
    among the text's. Only the parts of the text that share seeds with the item are looked at.
    """
    place, length = _shared_parts(item, text, least)
    text = np.where(place >= 0, text[place], 0)
    free_item, free_text, out = np.ones(len(item), bool), place >= 0, []
    while length >= least:
        a, b = _running(item, length), _running(text, length)
        b_at = _unmarked(free_text, length)
        a_at = _unmarked(free_item, length)
        a_at = a_at[np.isin(a[a_at], b[b_at])]
        for i in a_at.tolist():
            if free_item[i: i + length].all():
                for j in b_at[b[b_at] == a[i]].tolist():
                    if free_text[j: j + length].all() and (item[i: i + length] == text[j: j + length]).all():
                        out.append((i, int(place[j]), length))
                        free_item[i: i + length] = free_text[j: j + length] = False
                        break
        length -= 1
    return out


def _shared_parts(item: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, int]:
    """Places of the text's words in seeds that the item has too, a -1 after each stretch; the longest stretch."""
    if min(len(item), len(text)) < least:
        return np.zeros(0, np.int64), 0
    seeds = np.flatnonzero(np.isin(_running(text, least), _running(item, least)))
    near = np.zeros(len(text) + 1, np.int64)
    np.add.at(near, seeds, 1)
    np.add.at(near, seeds + least, -1)
    at = np.flatnonzero(np.cumsum(near[:-1]))
    ends = np.flatnonzero(np.diff(np.append(at, len(text) + 1)) > 1) + 1
    return np.insert(at, ends, -1), min(len(item), int(np.diff(np.append(0, ends)).max())) if len(at) else 0


def _running(hashes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words, each from the sums before and after it."""
    power = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(hashes), _BASE))])
    back = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(hashes), _INVERSE))])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1])])
    runs = total[length:] - total[:-length]
    return runs * back[: len(runs)]


def _unmarked(free: np.ndarray, length: int) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(free)])
    return np.flatnonzero(total[length:] - total[:-length] == length)
