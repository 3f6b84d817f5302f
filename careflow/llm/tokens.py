"""Token counts and token ids of whole texts, by a public tokenizer's file.

Texts are cut where the tokenizer's own splitting can't reach across: before white space that
follows a word, and before most punctuation after a letter. Each distinct cut is encoded once per
task, in batches of about equal bytes; long texts never reach the tokenizer whole. Cuts are told apart
by 64-bit hashes. The cuts suit byte-level and word-end BPE files that split at white space, letters,
digits and punctuation; special tokens must hold no white space and no ASCII punctuation besides ``<|>_'``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.words import WHITE_SPACE, hash_spans, slices

BATCH_BYTES = 1 << 18
KNOWN_CUTS = 1_500_000  # kept by a task; then it starts afresh
TOKEN_LIMIT = 512

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+,-./:;=?@[\\]^`{}~")] = True
# The last two bytes of white space outside ASCII, in UTF-8; a cut after it could divide one run of white space.
_WIDE_SPACE = np.zeros(1 << 16, bool)
_WIDE_SPACE[[0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F]] = True


class Encoder:
    """Encodes slices of texts with a tokenizer given as the text of its JSON file.

    Each task makes its own, so that what it has learnt takes no memory from later stages.
    """

    def __init__(self, source: str, keep_ids: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep_ids = keep_ids
        rules = str(json.loads(source).get("normalizer"))
        self.folds = "Lowercase" in rules and r"\\s+" in rules  # then case and kind of white space make no difference
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.length = np.zeros(1 << 12, np.int64)
        self.at = np.zeros(1 << 12, np.int64)
        self.ids = np.zeros(1 << 14, np.uint32)
        self.used = 0

    def _learn(self, keys: list[int], texts: list[bytes]) -> None:
        """Encode cuts not seen before and remember their ids."""
        low = 0
        while low < len(texts):
            high, size = low, 0
            while high < len(texts) and (high == low or size + len(texts[high]) <= BATCH_BYTES):
                size += len(texts[high])
                high += 1
            batch = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts[low:high]], add_special_tokens=False)
            n, i = np.array([len(found) for found in batch], np.int64), len(self.known)
            self.known.update(zip(keys[low:high], range(i, i + high - low)))
            self.length = _put(self.length, i, n)
            if self.keep_ids:
                self.at = _put(self.at, i, self.used + np.cumsum(n) - n)
                self.ids = _put(self.ids, self.used, np.fromiter(chain.from_iterable(found.ids for found in batch), np.uint32))
                self.used += int(n.sum())
            low = high

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = cut_places(data, offsets)
        raw = data.tobytes()
        if self.folds and b"<|" not in raw:  # special tokens keep their case
            data = _FOLD[data]
            raw = data.tobytes()
        end = np.append(start[1:], len(data))
        hashed, first, place = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        keys = hashed.tolist()
        if len(self.known) + len(keys) > KNOWN_CUTS:
            self._forget()
        new = np.array([i for i, key in enumerate(keys) if key not in self.known], np.int64)
        at = first[new]
        self._learn([keys[i] for i in new], [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
        return start, np.array([self.known[key] for key in keys], np.int64)[place]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        start, cut = self._cuts(data, offsets)
        total = np.concatenate([[0], np.cumsum(self.length[cut])])
        return np.diff(total[np.searchsorted(start, offsets)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin and end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start, cut = self._cuts(data, offsets)
        length = self.length[cut]
        total = np.concatenate([[0], np.cumsum(length)])
        place = np.repeat(self.at[cut] - total[:-1], length) + np.arange(total[-1])
        return self.ids[place], total[np.searchsorted(start, offsets)]


def _put(held: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` from place ``at`` on, in a larger array where they don't fit."""
    if at + len(values) > len(held):
        held = np.resize(held, 2 * (at + len(values)))
    held[at: at + len(values)] = values
    return held


def cut_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where cuts begin: at each text, before white space after anything else, and before a mark after a letter."""
    space = WHITE_SPACE[data]
    begins = np.zeros(len(data), bool)
    before = data[:-1]
    solid = ~space[:-1] & (before > 32)
    solid[1:] &= ~_WIDE_SPACE[before[:-1].astype(np.uint16) << 8 | before[1:]]
    begins[1:] = solid & space[1:] | _LETTER[before] & _MARK[data[1:]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def token_counts(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row; a null text counts as empty.

    ``tokenizer`` is a file for the tokenizers library (default: byte_bpe_50k.json in TOKENIZER_DIR). The
    driver reads it. Strings of special tokens inside a text are one token each, the library's default.
    """
    source = shared_source(docs, tokenizer, "byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Encoder(source.value, keep_ids=False)
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                found = own.counts(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(found)), pa.array(np.diff(offsets)), pa.array(found)],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit))


def shared_source(docs: DataFrame, tokenizer: str | None, default: str):
    path = Path(tokenizer) if tokenizer else Path(os.environ["TOKENIZER_DIR"], default)
    return docs.sparkSession.sparkContext.broadcast(path.read_text(encoding="utf-8"))
