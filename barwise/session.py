"""Session helpers: shared scratch locations and lineage cuts.

Every job that rewrites a table it also reads, or that must survive the loss
of an executor, stores intermediate results as Parquet beside the session's
checkpoints. Columns compress there to a fraction of the rows that a
``DataFrame.checkpoint()`` would write. The checkpoint folder is the one the
cluster names in ``spark.checkpoint.dir``; only when the session has none (a
local test session, for instance) is a folder under the SQL warehouse used. On
a cluster a missing setting is an error, since that folder may be local.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_barwise_checkpoints"


def _spark_context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured."""
    sc = _spark_context(spark)
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
        return configured
    if sc is not None and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    fallback = f"{warehouse.rstrip('/')}/{_FALLBACK_SUBDIR}"
    if sc is not None:
        sc.setCheckpointDir(fallback)
    return fallback


def scratch_root(spark: SparkSession) -> str:
    """A fresh, uniquely named folder for tables written by one run of a job.

    It lives next to the checkpoints, so it is on storage every executor sees.
    """
    base = spark.conf.get("barwise.scratch.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/barwise-run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` as Parquet to a new folder on shared storage and read it back."""
    path = scratch_root(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` when it has fewer partitions than the cluster has cores.

    A large table stored in a few big files (or row groups) is read by a few
    tasks; CPU-heavy parsing after such a read would then run on a few cores.
    Checking the partition count only plans the read, it runs no job. On a
    cluster reading many files the input already has enough splits and is
    left as it is.
    """
    try:
        parts = df.rdd.getNumPartitions()
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions expose neither RDDs nor a SparkContext
        return df
    if parts >= cores:
        return df
    return df.repartition(cores * 2, *cols)
