"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into units (white space and the word after it) and, for a share of the texts, into prefix,
middle and suffix, which are put in another order behind the marks <P>, <M> and <S>. Each text leaves its task as
pieces of a few units, keyed by text and place in the output. One shuffle deals them out by text and sorts them by
place, so that the output streams past piece by piece: no task ever holds a whole text, however long. To check an
output, its pieces are sorted once more, now by the place that the marks give them, and stream past again.

The cuts and the form of a text follow from a hash of its doc_id, so a repeated run gives the same texts. Null texts
count as empty, and a null doc_id as an empty one. Rows that are equal each give a row of their own, and so do
different texts under one doc_id. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.words import WHITE_SPACE, slices

SEED = 42
MOVED_PERCENT = 50  # texts that are cut at all
SUFFIX_FIRST_PERCENT = 80  # of those, texts whose suffix comes first
PIECE_BYTES = 1 << 14
PREFIX, MIDDLE, SUFFIX, END = range(4)
MARKS = {b"<P>": PREFIX, b"<M>": MIDDLE, b"<S>": SUFFIX}
ORDER = {"plain": (), "psm": (b"<P>", b"<S>", b"<M>"), "spm": (b"<S>", b"<P>", b"<M>")}

_KEY = "doc_id long, text_key long"
_PIECES = f"{_KEY}, at long, n long, form string, piece binary"
_PARTS = f"{_KEY}, part int, at long, piece binary, copies long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string"
_DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def output_pieces(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``(doc_id, text_key, at, n, form, piece)``: the outputs in pieces, each text's together in one partition and sorted by ``at``.

    ``n`` is the number of units of the text, ``form`` is plain, psm or spm. Empty texts and texts that hold a mark stay plain.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(lambda batches: _cut(batches, seed), _PIECES)
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "at")


def training_texts(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``(doc_id, form, output)``, one row per row of ``docs``. Holds one whole output at a time; ``output_pieces`` doesn't."""
    return output_pieces(docs, seed).mapInArrow(_join, "doc_id long, form string, output string")


def digested(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` its cuts, the SHA-256 of its output, and that of the text restored from output and form."""
    parts = output_pieces(docs, seed).mapInArrow(_take_apart, _PARTS)
    return parts.sortWithinPartitions("doc_id", "text_key", "part", "at").mapInArrow(_restore, _DIGESTS)


def _cut(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
        for row, data, offsets in slices(batch.column("text")):
            ends = _unit_ends(data, offsets)
            first = np.searchsorted(ends, offsets, "right")
            first[0] = 0
            raw, rows = data.tobytes(), []
            for i, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                doc_id, key, text = ids[row + i], keys[row + i], raw[low:high]
                own = ends[first[i]: first[i + 1]] - low
                form, a, b = _plan(doc_id, len(own), text, seed)
                cut = [0, *own.tolist()] if form != "plain" else [0]
                bounds = {PREFIX: (0, cut[a]), MIDDLE: (cut[a], cut[b]), SUFFIX: (cut[b], len(text))} if form != "plain" else {}
                sections = [(mark, *bounds[MARKS[mark]]) for mark in ORDER[form]] or [(b"", 0, len(text))]
                at = 0
                for mark, start, end in sections:
                    for from_, to in _chunks(own, start, end):
                        rows.append((doc_id, key, at, len(own), form, mark + text[from_:to]))
                        at, mark = at + 1, b""
            yield _batch(rows, _PIECES)


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units end: after each word, and at the end of a text that ends in white space."""
    inside = ~WHITE_SPACE[data]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    after[last] = False
    ends = inside & ~after
    ends[last] = True
    return np.flatnonzero(ends) + 1


def _plan(doc_id: int | None, n: int, text: bytes, seed: int) -> tuple[str, int, int]:
    """The form of a text, and after how many units its prefix and its middle end."""
    h = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    if not text or h[2] % 100 >= MOVED_PERCENT or any(mark in text for mark in MARKS):
        return "plain", 0, 0
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    return "spm" if h[3] % 100 < SUFFIX_FIRST_PERCENT else "psm", a, b


def _chunks(ends: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Whole units of up to PIECE_BYTES together; a longer unit is cut anywhere. An empty section is one empty piece."""
    while end - start > PIECE_BYTES:
        fits = int(np.searchsorted(ends, start + PIECE_BYTES, "right")) - 1
        to = int(ends[fits]) if fits >= 0 and ends[fits] > start else start + PIECE_BYTES
        yield start, to
        start = to
    yield start, end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(is new, row)`` for each piece of a sorted partition; equal rows of the input differ in nothing, so their pieces come in runs."""
    before = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row[:2] != before, row
            before = row[:2]
        yield None, None


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output as it passes, and give its pieces the places that the marks name."""
    rows, now = [], None

    def finish() -> None:
        if now:
            marked = now["form"] != "plain"
            rows.append((*now["key"], END, 0, None, now["copies"], now["n"], now["form"], now["chars"][PREFIX] if marked else None,
                         now["chars"][MIDDLE] if marked else None, now["digest"].hexdigest()))

    for new, row in _texts(batches):
        if row is None:  # end of a batch
            yield _batch(rows, _PARTS)
            rows.clear()
            continue
        doc_id, key, at, n, form, piece = row
        if new:
            finish()
            now = {"key": (doc_id, key), "n": n, "form": form, "digest": hashlib.sha256(), "copies": 0, "at": -1, "part": PREFIX, "chars": [0, 0, 0]}
        now["copies"] += at == 0
        if at == now["at"]:
            continue
        now["at"] = at
        now["digest"].update(piece)
        if form != "plain" and piece[:3] in MARKS:
            now["part"], piece = MARKS[piece[:3]], piece[3:]
        now["chars"][now["part"]] += int(np.count_nonzero(np.frombuffer(piece, np.uint8) & 0xC0 != 0x80))
        rows.append((doc_id, key, now["part"], at, piece, None, None, None, None, None, None))
    finish()
    yield _batch(rows, _PARTS)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the restored texts as they pass; each text's last row brings the rest of its result."""
    rows, digest = [], hashlib.sha256()
    for _, row in _texts(batches):
        if row is None:
            yield _batch(rows, _DIGESTS)
            rows.clear()
        elif row[2] != END:
            digest.update(row[4])
        else:
            rows += [(row[0], *row[6:], digest.hexdigest())] * row[5]
            digest = hashlib.sha256()


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, now, schema = [], None, "doc_id long, form string, output string"
    finish = lambda: rows.extend([(now[0], now[1], b"".join(now[2]).decode())] * now[3] if now else [])
    for new, row in _texts(batches):
        if row is None:
            yield _batch(rows, schema)
            rows.clear()
            continue
        doc_id, _, at, _, form, piece = row
        if new:
            finish()
            now = [doc_id, form, [], 0]
        now[3] += at == 0
        if at == len(now[2]):
            now[2].append(piece)
    finish()
    yield _batch(rows, schema)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(list(c), _TYPES[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])
