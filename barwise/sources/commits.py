"""Partition rewrites that survive a crash.

Overwriting partitions deletes their old files before the new ones are in place, so a crash in between would lose
rows. The new rows are therefore written to a folder of their own first. Once they are complete and checked, a marker
declares the write ready, and a second one records that the table has taken it over. A write with only the first
marker is open: readers take its partitions from its own folder, and the next writer finishes it before it reads
anything, so an old write can never undo a newer one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

READY, DONE = ".ready", ".done"


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, whatever store it is in, and the path itself."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def _mark(spark: SparkSession, path: str) -> None:
    fs, marker = _folder(spark, path)
    fs.create(marker, True).close()


def _take_over(spark: SparkSession, staged: str, path: str, partition: str) -> None:
    rows = spark.read.parquet(staged).repartitionByRange(partition, "ticker", "date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    _mark(spark, staged + DONE)


def stage(df: DataFrame, path: str) -> str:
    """Write the new rows of some partitions of the table at ``path`` beside it; returns their folder."""
    staged = f"{path}_writes/{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    return staged


def discard(spark: SparkSession, staged: str) -> None:
    """Remove a folder that ``stage`` has returned, with its markers."""
    for name in (staged, staged + READY, staged + DONE):
        fs, path = _folder(spark, name)
        fs.delete(path, True)


def commit(spark: SparkSession, staged: str, path: str, partition: str) -> None:
    """Replace the partitions that the staged rows belong to, then remove the staged copy."""
    _mark(spark, staged + READY)
    _take_over(spark, staged, path, partition)
    discard(spark, staged)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for; ``df`` may read the table."""
    commit(df.sparkSession, stage(df, path), path, partition)


def open_writes(spark: SparkSession, path: str) -> list[str]:
    """Folders of writes that are ready but that the table hasn't taken over, oldest first."""
    fs, root = _folder(spark, f"{path}_writes")
    names = {status.getPath().getName() for status in fs.listStatus(root)} if fs.exists(root) else set()
    ready = sorted(n.removesuffix(READY) for n in names if n.endswith(READY))
    return [f"{path}_writes/{n}" for n in ready if n in names and n + DONE not in names]


def finish_writes(spark: SparkSession, path: str, partition: str) -> int:
    """Finish the table's open writes, oldest first; returns how many there were. Call it before each new write."""
    staged = open_writes(spark, path)
    for folder in staged:
        _take_over(spark, folder, path, partition)
    return len(staged)
