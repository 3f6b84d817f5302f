"""Token counts and ids against the tokenizers library on whole texts; packing against its own rules. Texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from careflow.llm.packing import pack_documents, plan
from careflow.llm.tokens import token_counts

ODD = ["", None, " ", "\n\n  x", "a  b", "it's THE 'S don't, x.y,z!!  ", "<|endoftext|>", "a <|endoftext|>b<|ENDOFTEXT|> <|startoftext|>", "é  \n b  c　\n d",
       "naïve café ,́ ΟΔΟΣ. x\x1c \x1f y", "word," * 900, "x" * 5000, "🙂🙃 a🙂,b", "1234 5,6 a1,b2", "\t\ttab\r\nline \r\n", "...,,, a...b ''' a'll"]


def texts():
    rng = random.Random(2)
    parts = ["the", "The", ",", ".", " ", "  ", "\n", " ", "'s", "'", "<|", "|>", "é", "日本", "12", "a", "-", " ", "<|endoftext|>", "_", "\x85", "!"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(600)] + ["lorem ipsum " * 4000]


def library(name, add=False):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def table(spark, rows):
    return spark.createDataFrame([(t, i, "x") for i, t in enumerate(rows)], "text string, doc_id long, length string").repartition(3)


def test_counts_are_the_librarys(spark):
    rows, whole = texts(), library("byte_bpe_50k.json")
    got = {r.doc_id: r for r in token_counts(table(spark, rows)).collect()}
    for i, t in enumerate(rows):
        n = len(whole.encode(t or "", add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 512), repr(t)


def test_pieces_hold_the_librarys_ids_and_sequences_have_no_gaps(spark):
    rows, whole = texts(), library("word_bpe_49k.json")
    got = pack_documents(table(spark, rows)).collect()
    pieces = {(r.doc_id, r.piece): r for r in got}
    assert len(pieces) == len(got)
    n = 0
    for i, t in enumerate(rows):
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        for k, start in enumerate(range(0, len(ids), 2048)):
            part, r = ids[start: start + 2048], pieces[i, k]
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes())), repr(t)
            n += 1
    assert n == len(got)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r.length for r in got) // 2048) + 1


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_once_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(3.2, 1, 3000).astype(int), 1, 200)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    used, sequences = {}, 0
    for times, combination in plan(counts, 200):
        assert sum(length * n for length, n in combination.items()) <= 200
        sequences += times
        for length, n in combination.items():
            used[length] = used.get(length, 0) + times * n
    assert used == counts
    assert sequences <= -(-lengths.sum() // 200) + 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(none).count() == 0 and pack_documents(none).count() == 0
