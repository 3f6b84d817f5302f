"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read again as the
next one's documents. The first four return the documents that they keep, with all columns.

Rows without a doc_id are judged by their texts like any others; only the near-duplicate stage, which tells documents apart by
their ids, and decontamination leave them alone. Rows that repeat a doc_id are one document to the near-duplicate stage, and one of them stays.
Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.decontamination import without_contaminated
from careflow.llm.near_duplicates import near_duplicate_groups
from careflow.llm.packing import pack_documents
from careflow.llm.quality import quality_verdicts
from careflow.llm.toxicity import learn, scored_by
from careflow.session import saved
from careflow.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or incompressible."""
    return _without(docs, quality_verdicts(_by_key(docs)).filter("not kept"))


def keep_clean_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic texts."""
    model = learn(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scored_by(model, _by_key(docs)).filter("predicted = 1"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicate_groups(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one_each).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", keep_clean_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


def _key():
    return F.xxhash64("doc_id", "text")


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts under a key that rows share only if they are equal in id and text, and so get one verdict."""
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    gone = rejected.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", _key()).join(gone, "_key", "left_anti").select(docs.columns)
