"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy over Arrow columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are handled in slices of a few megabytes, so memory follows the
longest single text, not the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG = 256
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts. ``first[i]:first[i + 1]`` are the words of text i."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row of the first text, bytes, offsets) for runs of whole texts of about ``max_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield row, raw[at[row]: at[end]], at[row: end + 1] - at[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, lower: bool, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts at ``separators`` (a flag for each byte value) and hash each word; ``lower`` folds A-Z first."""
    n = len(data)
    if lower:
        data = _LOWER[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    inside = ~separators[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    return Words(hash_spans(data, start, end), start, end, np.searchsorted(start, offsets), data)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each span of bytes. Folds eight bytes at a time; the few spans over 256 bytes get a digest of their own."""
    if not len(start):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    length = end - start
    out = mix((eight[start] & _MASKS[np.minimum(length, 8)]) + length.astype(np.uint64) * _STEP)
    more, done = np.flatnonzero((length > 8) & (length <= _LONG)), 8
    while len(more):
        left = length[more] - done
        out[more] = mix(out[more] * _STEP + (eight[start[more] + done] & _MASKS[np.minimum(left, 8)]))
        more, done = more[left > 8], done + 8
    for i in np.flatnonzero(length > _LONG):
        out[i] = int.from_bytes(hashlib.blake2b(data[start[i]: end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each run's first word; runs stay within one text."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _STEP + w.hash[k: k + n]
    text = np.repeat(np.arange(len(w)), np.diff(w.first))
    whole = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(out[whole]), whole


def shingle_sets(w: Words, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text. A text of fewer words has its whole sequence as its one
    shingle; a text without words has none."""
    hashed, at = windows(w, size)
    cuts = np.searchsorted(at, w.first)
    for i in range(len(w)):
        count = w.first[i + 1] - w.first[i]
        if count >= size:
            found = np.sort(hashed[cuts[i]: cuts[i + 1]])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif count:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for x in w.hash[w.first[i]: w.first[i + 1]]:
                    whole = whole * _STEP + x
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
