"""Packing of token sequences into training sequences of fixed length, by exact complements.

Pieces of one length are alike, so the plan is made on the number of pieces of each length: at most
``capacity`` numbers, however many documents there are. The longest piece left takes the single
length, the pair or the triple that fills its sequence exactly; where none is left, the best
fits. A combination is used as often as the counts allow. Spark then deals the pieces out to the
places that the plan has for their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.tokens import Encoder, shared_source
from careflow.llm.words import slices
from careflow.session import saved

CAPACITY = 2048
END = 0
_RANKED = 500_000  # pieces ranked in one task

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and a closing id 0; null and empty texts are that id alone. Only documents over
    ``capacity`` are cut. ``sequence_id`` and ``offset`` say where the piece lies; sequences have no gaps.
    Repeated rows are packed as often as they come.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places = docs.sparkSession.createDataFrame(places_of(plan(counts, capacity)) or [(0,) * 6],
                                               "of long, low long, high long, times long, first long, at long")
    groups = max(1, sum(counts.values()) // _RANKED)
    ranked = _ranked(pieces, groups)
    turn = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.floor(turn / F.col("times"))).alias("sequence_id"),
                    (F.col("at") + turn % F.col("times") * F.col("length")).alias("offset")))


def _ranked(pieces: DataFrame, groups: int) -> DataFrame:
    """Number the pieces of each length from 0; a frequent length is numbered in several tasks."""
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = pieces.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return pieces.withColumn("rank", F.row_number().over(within) - 1).join(base, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base"))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token sequences, cut where they are longer than ``capacity``."""
    source = shared_source(docs, tokenizer, "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Encoder(source.value, keep_ids=True)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, data, offsets in slices(batch.column("text")):
                rows = []
                ids, at = own.encode(data, offsets)
                for i in range(len(at) - 1):
                    whole = np.append(ids[at[i]: at[i + 1]], np.uint32(END)).astype("<u4")
                    for n, start in enumerate(range(0, len(whole), capacity)):
                        piece = whole[start: start + capacity]
                        rows.append((doc_ids[row + i], n, start, len(piece), zlib.crc32(piece.tobytes())))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations as (how many sequences, {length: pieces of it in each}); they use up all counts."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    out = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            combination = Counter([longest, *(_exact(left, capacity - longest) or _best_fit(left, capacity - longest))])
            left[longest] += 1
            times = min(int(left[length]) // n for length, n in combination.items())
            for length, n in combination.items():
                left[length] -= times * n
            out.append((times, dict(combination)))
    return out


def _exact(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three pieces that are ``gap`` long together, the longest first."""
    if gap == 0:
        return []
    if left[gap]:
        return [gap]
    if pair := _pair(left, gap, gap - 1):
        return pair
    for a in np.flatnonzero(left[: gap - 1])[::-1]:
        if 3 * a < gap:
            break
        left[a] -= 1
        pair = _pair(left, gap - int(a), int(a))
        left[a] += 1
        if pair:
            return [int(a), *pair]
    return None


def _pair(left: np.ndarray, total: int, most: int) -> list[int] | None:
    a = np.arange(min(most, total - 1), (total - 1) // 2, -1)
    found = a[(left[a] > 0) & (left[total - a] > (a == total - a))]
    return [int(found[0]), total - int(found[0])] if len(found) else None


def _best_fit(left: np.ndarray, gap: int) -> list[int]:
    out, left = [], left.copy()
    while gap and len(fits := np.flatnonzero(left[: gap + 1])):
        out.append(int(fits[-1]))
        left[fits[-1]] -= 1
        gap -= out[-1]
    return out


def places_of(combinations: list[tuple[int, dict[int, int]]]) -> list[tuple[int, ...]]:
    """Rows (length, first rank, rank after the last, pieces per sequence, first sequence, offset)."""
    rows, ranks, sequence = [], Counter(), 0
    for times, combination in combinations:
        at = 0
        for length, n in combination.items():
            rows.append((length, ranks[length], ranks[length] + times * n, n, sequence, at))
            ranks[length] += times * n
            at += n * length
        sequence += times
    return rows
