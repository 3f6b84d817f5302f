"""Quality rules: counts of words, symbols and repeats, and bands of compression ratios.

Repetitive text compresses far better than prose, random text hardly at all. Both the ratio of
the whole text and that of each of its fixed chunks are held against limits. The whole text's limits
depend on its length, as longer texts compress better; of the chunks, few may be outside theirs. The limits leave room
for formulaic prose such as contracts; texts full of symbols, which compress like it, have tighter ones. Letters of
alphabets that take two or three bytes each (Cyrillic, Greek, Hindi and the like) count as one and a half, or plain prose in them would seem repetitive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.words import Words, hash_spans, mix, slices, windows, words

LEAST_WORDS = 20
REPEAT_WINDOW = 8
REPEAT_PERCENT = 30
LEVEL = 3
CHUNK_BYTES = 2048
# Bytes from which limits hold, the lowest ratio of size to compressed size, and the highest for prose and for texts full of symbols.
RATIO_BANDS = ((0, 0.0, 2.5, 2.5), (256, 1.2, 2.6, 2.4), (1024, 1.4, 3.1, 2.45), (4096, 1.5, 3.3, 2.7), (16384, 1.5, 3.6, 3.2), (65536, 1.5, 4.0, 4.0))
CHUNK_BAND = (1.5, 2.7, 2.2)
SYMBOL_PERCENT = 1  # of a text's bytes, from which it is full of symbols
ODD_CHUNK_PERCENT = 10

# Bytes of a letter that don't count, by its first byte: U+0380 to U+07FF and U+0800 to U+1FFF.
_WIDE_LETTER = np.zeros(256)
_WIDE_LETTER[0xCE:0xE0] = 0.5
_WIDE_LETTER[0xE0:0xE2] = 1.5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts, ratios and the verdict ``kept``.

    ``base_failed`` marks texts of under 20 words, or with over 30% of their words in eight-word runs
    that come twice or more. ``ratio`` is null for empty texts, ``odd_chunks`` (the share of chunks outside their limits)
    for texts shorter than a chunk; a null rejects nothing. A null text counts as empty, and is not kept.
    """
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _measure, f"doc_id long, {counts}, n_bytes long, ratio double, odd_chunks double")
    low = high = F.lit(None).cast("double")
    crowded = 100 * F.col("n_symbols") >= SYMBOL_PERCENT * F.col("n_bytes")
    for least, lowest, prose, symbols in RATIO_BANDS:
        low = F.when(F.col("n_bytes") >= least, lowest).otherwise(low)
        high = F.when(F.col("n_bytes") >= least, F.when(crowded, symbols).otherwise(prose)).otherwise(high)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    in_band = F.coalesce(F.col("ratio").between(low, high), F.lit(True)) & F.coalesce(100 * F.col("odd_chunks") <= ODD_CHUNK_PERCENT, F.lit(True))
    return found.select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & in_band).alias("kept"), "ratio", "odd_chunks")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            w = words(data, offsets, lower=False)
            columns = [*_counts(w, offsets), np.diff(offsets)]
            crowded = 100 * columns[_COUNTS.index("n_symbols")] >= SYMBOL_PERCENT * columns[-1]
            ratios = [_ratios(pack, data[a:b], high) for a, b, high in zip(offsets[:-1], offsets[1:], np.where(crowded, CHUNK_BAND[2], CHUNK_BAND[1]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(w)), *(pa.array(np.asarray(c, np.int64)) for c in columns),
                 *(pa.array([r[k] for r in ratios], pa.float64()) for k in (0, 1))],
                ["doc_id", *_COUNTS, "n_bytes", "ratio", "odd_chunks"])


def _ratios(pack: zstandard.ZstdCompressor, text: np.ndarray, high: float) -> tuple[float | None, float | None]:
    """The ratio of the whole text, and the share of its chunks outside their limits."""
    ratio = lambda part: (len(part) - _WIDE_LETTER[part].sum()) / len(pack.compress(part.tobytes()))
    whole = ratio(text) if len(text) else None
    if len(text) < CHUNK_BYTES:
        return whole, None
    starts = [*range(0, len(text) - CHUNK_BYTES, CHUNK_BYTES), len(text) - CHUNK_BYTES]  # the last one reaches the end
    return whole, sum(not CHUNK_BAND[0] <= ratio(text[i: i + CHUNK_BYTES]) <= high for i in starts) / len(starts)


def _counts(w: Words, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of _COUNTS for each text."""
    texts = len(w)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    in_word = np.zeros(len(w.data) + 1, np.int8)
    in_word[w.start] += 1
    in_word[w.end] -= 1
    inside = np.cumsum(in_word[:-1]) > 0
    inside[w.start] = True  # where one text's last word touches the next text's first
    word_chars = total(inside & (w.data & 0xC0 != 0x80))

    begin = np.union1d(offsets[:-1], np.flatnonzero(w.data == 10) + 1)
    begin = begin[begin < len(w.data)]
    end = np.append(begin[1:], len(w.data))
    end = end - (w.data[end - 1] == 10)
    worded = np.searchsorted(w.start, end) > np.searchsorted(w.start, begin)
    begin, end = begin[worded], end[worded]
    of = np.searchsorted(offsets, begin, "right") - 1
    _, first = np.unique(mix(hash_spans(w.data, begin, end) + mix(of.astype(np.uint64))), return_index=True)
    dup_lines = np.bincount(of, minlength=texts) - np.bincount(of[first], minlength=texts)

    hashed, at = windows(w, REPEAT_WINDOW)
    of = np.searchsorted(w.first, at, "right") - 1
    _, place, n = np.unique(mix(hashed + mix(of.astype(np.uint64))), return_inverse=True, return_counts=True)
    again = at[n[place] > 1]
    cover = np.zeros(len(w.hash) + 1, np.int64)
    cover[again] += 1
    cover[again + REPEAT_WINDOW] -= 1
    repeats = np.diff(np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])[w.first])
    return [np.diff(w.first), word_chars, total(_SYMBOL[w.data]), dup_lines, repeats]
