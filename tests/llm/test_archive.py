"""Archive round trip: records read back equal the made-up pages written."""

from __future__ import annotations

import hashlib

import pytest

from careflow.llm.archive import page_records, read_archive, write_archive

LARGE = "é" * 500


def pages(spark):
    rows = [(1, "http://a/\r\nX: 1", LARGE), (7, "http://b/", LARGE), (3, None, LARGE), (4, "u", None), (5, "u", ""), (6, "u", "é" * 499), (8, "u", "é" * 499),
            (9, "u", "x\r\n\r\nWARC/1.1\r\n" * 90), (9, "u", "x\r\n\r\nWARC/1.1\r\n" * 90)]
    return spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string").repartition(3), rows


def test_round_trip(spark, tmp_path):
    df, rows = pages(spark)
    got = sorted((tuple(r) for r in page_records(df, str(tmp_path / "a")).collect()), key=str)
    want = []
    for i, _, html in rows:
        body = (html or "").encode()
        revisit = html == LARGE and i != 7
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None))
    assert got == sorted(want, key=str)


def test_payloads_are_stored_once_and_records_are_exact(spark, tmp_path):
    df, rows = pages(spark)
    write_archive(df, str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == len({h or "" for _, _, h in rows})
    for r in read_archive(spark, str(tmp_path / "a")).collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        assert "X" not in fields and int(fields["Content-Length"]) == len(block) - 4
        assert block.endswith((bytes(r.payload) if r.record_type == "response" else b"") + b"\r\n\r\n")


def test_damaged_payload_is_noticed(spark, tmp_path):
    df, _ = pages(spark)
    write_archive(df, str(tmp_path / "a"))
    good = spark.read.parquet(str(tmp_path / "a/payloads"))
    good.selectExpr("reverse(digest) digest", "response_id", "packed").write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).selectExpr("reverse(digest) digest", "headers").write.parquet(str(tmp_path / "b/headers"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archive(spark, str(tmp_path / "b")).collect()


def test_empty_table(spark, tmp_path):
    assert page_records(pages(spark)[0].limit(0), str(tmp_path / "a")).count() == 0
