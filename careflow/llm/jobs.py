"""One entry per job on training text: ``job(spark, tables_dir) -> DataFrame``, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careflow.llm.archive import page_records
from careflow.llm.centroids import cluster_report
from careflow.llm.decontamination import contaminated_documents
from careflow.llm.fill_in_middle import digested
from careflow.llm.main_text import main_texts
from careflow.llm.minhash import minhash_groups
from careflow.llm.near_duplicates import near_duplicate_groups
from careflow.llm.packing import pack_documents
from careflow.llm.quality import quality_verdicts
from careflow.llm.tokens import token_counts
from careflow.llm.toxicity import toxicity_scores
from careflow.llm.url_filter import url_verdicts
from careflow.session import shared_dir
from careflow.sources.tables import read_table


def warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a fresh shared folder and list the records read back."""
    return page_records(read_table(spark, tables_dir, "pages"), shared_dir(spark, "archive"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url and its aliases."""
    return url_verdicts(read_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read_table(spark, tables_dir, "pages"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents")).drop("ratio", "odd_chunks")


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in the training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"))


def minhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, by word pairs, and the one of each group that is kept."""
    return minhash_groups(read_table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding."""
    return cluster_report(read_table(spark, tables_dir, "embeddings"))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts and digests of every document's fill-in-the-middle text."""
    return digested(read_table(spark, tables_dir, "documents"))
