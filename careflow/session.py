"""Spark session settings used by the jobs.

The jobs never depend on these settings for correctness; they only make the
physical plan a good one: adaptive execution coalesces small shuffle
partitions and splits skewed ones at run time, and the session time zone is
UTC so timestamp arithmetic is repeatable.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that hold on a laptop and on a large cluster alike.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A document that repeats a key is still JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Sort-merge joins split a partition that is 5x the median and over 256 MB.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # The jobs never force a broadcast of a table that grows with the data: a join
    # side is broadcast only when its size, estimated before or measured during
    # the run, is under these bounds.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}


def build_session(master: str | None = None, app_name: str = "careflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (adaptive execution merges partitions that turn out small).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RUNTIME_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job outputs under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. A local-mode session that
    has none gets one under the system temporary folder (one machine, so a
    local folder is shared by every task); any other session must set it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="careflow-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: computed once, and safe from lost executors."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
