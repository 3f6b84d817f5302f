"""A content-addressed archive of web records in WARC format.

Each payload is stored once, gzipped, under its SHA-256. The exact headers of every record are kept
apart, with the digest of their payload. Reading joins the two, checks each payload against its digest and gives the
original records back.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000  # equal payloads from this size on are revisits of one response
_BATCH_BYTES = 16_000_000


def write_archive(pages: DataFrame, folder: str, captured: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to ``folder``; a null page has an empty payload.

    Of records with equal payloads of at least REVISIT_BYTES, that with the largest page_id is the response and the others
    revisit it. Smaller ones are all responses, though their payload is stored once too. Rows that repeat a
    page_id and its payload are records of the same type. Control characters are dropped from urls.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    packed = rows.select("digest", "page_id", "payload").mapInArrow(_pack, "digest string, page_id long, packed binary")
    packed.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.max_by("packed", F.coalesce("page_id", F.lit(-(1 << 62)))).alias("packed")).write.option(
        "compression", "none").parquet(f"{folder}/payloads")

    responses = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "response_id")
    heads = rows.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes"))
    heads = heads.join(responses, "digest")
    revisit = (F.col("bytes") >= REVISIT_BYTES) & (F.col("page_id") != F.col("response_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    of_revisit = F.concat(line("WARC-Refers-To", uri("response_id")), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    revisit = F.coalesce(revisit, F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), F.coalesce(line("WARC-Record-ID", uri("page_id")), F.lit("")),
        F.when(revisit, of_revisit).otherwise(""), F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1F\x7F]", "")), F.lit("")),
        line("WARC-Date", F.lit(captured)), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")), line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")), F.lit("\r\n"))
    heads.withColumn("http", http).select("digest", F.concat(header, "http").alias("headers")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``page_id, record_type, refers_to, url, headers, payload, record``.

    ``payload`` is the full payload, also of revisits; ``record`` holds the bytes of the WARC record, to which a
    revisit adds no payload. A payload that doesn't match its digest ends the read with an error.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "packed")
    joined = spark.read.parquet(f"{folder}/headers").join(payloads, "digest").mapInArrow(_unpack, "headers string, payload binary")
    field = lambda name, pattern: F.nullif(F.regexp_extract("headers", rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))
    kind = field("WARC-Type", "(\\w+)")
    end = F.lit("\r\n\r\n").cast("binary")
    return joined.select(
        field("WARC-Record-ID", "<urn:page:(-?\\d+)>").cast("long").alias("page_id"), kind.alias("record_type"),
        field("WARC-Refers-To", "<urn:page:(-?\\d+)>").cast("long").alias("refers_to"), field("WARC-Target-URI", "([^\\r\\n]*)").alias("url"), "headers", "payload",
        F.concat(F.col("headers").cast("binary"), F.when(kind == "response", F.col("payload")).otherwise(F.lit(b"")), end).alias("record"))


def page_records(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` in ``folder`` and describe the records read back from it."""
    write_archive(pages, folder)
    return read_archive(pages.sparkSession, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [gzip.compress(x.as_py(), 5, mtime=0) for x in batch.column("payload")]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("page_id"), pa.array(packed, pa.binary())], ["digest", "page_id", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["headers", "payload"])
    for batch in batches:
        rows, size = [], 0
        for digest, headers, packed in zip(batch.column("digest"), batch.column("headers"), batch.column("packed")):
            payload = gzip.decompress(packed.as_py())
            if hashlib.sha256(payload).hexdigest() != digest.as_py():
                raise ValueError(f"payload {digest} does not match its digest")
            rows.append((headers.as_py(), payload))
            size += len(payload)
            if size > _BATCH_BYTES:
                yield out(rows)
                rows, size = [], 0
        yield out(rows)
