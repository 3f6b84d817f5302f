"""Table readers.

Each source table is one Parquet dataset ``<tables_dir>/<name>.parquet``.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan of whatever the job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from careflow.sources.schemas import STREAM_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; staging feeds use their declared schema."""
    reader = spark.read
    schema = STREAM_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of new Parquet files of a feed, with its declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, dir).pessoa`` reads ``pessoa.parquet`` once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]


def resolve_table(spark: SparkSession, tables_dir: str, name: str | None) -> DataFrame | None:
    """A table named at run time: ``<tables_dir>/<name>.parquet`` if it exists, else the catalog's table
    of that name. The name is never pasted into SQL text."""
    if name is None:
        return None
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" and spark.catalog.tableExists(name):
            return spark.table(name)
        raise


def staging_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The staged feeds by the name of their origin; each one's key is its first column."""
    t = Tables(spark, tables_dir)
    return {"agendamento": t.tbl_agendamento_consulta, "cancelamento": t.tbl_cancel_consulta, "hemocomponente": t.tbl_hemocomponente}
