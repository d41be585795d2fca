"""The quality gate per run attempt.

The batch of a run attempt is every scanned bar of the files that attempt
landed. The checks are computed for all attempts in one pass; each job below
selects its columns from that pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import quality as Q
from barwise.plans.landing import LANDED_BARS_SQL
from barwise.sources import landed as L
from barwise.tables import SourceTables


def attempt_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SourceTables(spark, data_dir)
    files = t.landed_files
    return Q.run_batches(files, L.landed_bars(files, t.vendor_rows))


def dq_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt with files: batch rows, failing when there are none."""
    return attempt_stats(spark, data_dir).select("run_id", "rows", (F.col("rows") > 0).alias("passed"))


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt with files: missing dates, tickers and closes in its batch."""
    return attempt_stats(spark, data_dir).select("run_id", "null_date", "null_ticker", "null_close")


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt with files: surplus rows per (date, ticker) in its batch."""
    return attempt_stats(spark, data_dir).select("run_id", "duplicate_keys")


def dq_negative_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt with files: closes below zero in its batch."""
    return attempt_stats(spark, data_dir).select("run_id", "negative_close")


def dq_negative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt with files: volumes below zero in its batch."""
    return attempt_stats(spark, data_dir).select("run_id", "negative_volume")


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attempt with files: the first failing check in fixed order, or a pass."""
    return Q.gate_report(attempt_stats(spark, data_dir))


# --- reference SQL -------------------------------------------------------------------------

ATTEMPT_STATS_SQL = f"""SELECT a.run_id,
  COALESCE(s.rows, 0)::BIGINT AS rows, COALESCE(s.null_date, 0)::BIGINT AS null_date,
  COALESCE(s.null_ticker, 0)::BIGINT AS null_ticker, COALESCE(s.null_close, 0)::BIGINT AS null_close,
  COALESCE(s.duplicate_keys, 0)::BIGINT AS duplicate_keys, COALESCE(s.negative_close, 0)::BIGINT AS negative_close,
  COALESCE(s.negative_volume, 0)::BIGINT AS negative_volume
FROM (SELECT DISTINCT run_id FROM landed_files) a LEFT JOIN (
  SELECT run_id, count(*) AS rows,
    count(*) FILTER (WHERE date IS NULL) AS null_date, count(*) FILTER (WHERE ticker IS NULL) AS null_ticker,
    count(*) FILTER (WHERE close IS NULL) AS null_close,
    count(*) - count(DISTINCT (date, ticker)) AS duplicate_keys,
    count(*) FILTER (WHERE close < 0) AS negative_close, count(*) FILTER (WHERE volume < 0) AS negative_volume
  FROM ({LANDED_BARS_SQL}) GROUP BY run_id
) s USING (run_id)"""

DQ_NON_EMPTY_SQL = f"SELECT run_id, rows, rows > 0 AS passed FROM ({ATTEMPT_STATS_SQL})"
DQ_NULL_COUNTS_SQL = f"SELECT run_id, null_date, null_ticker, null_close FROM ({ATTEMPT_STATS_SQL})"
DQ_DUPLICATE_KEYS_SQL = f"SELECT run_id, duplicate_keys FROM ({ATTEMPT_STATS_SQL})"
DQ_NEGATIVE_CLOSE_SQL = f"SELECT run_id, negative_close FROM ({ATTEMPT_STATS_SQL})"
DQ_NEGATIVE_VOLUME_SQL = f"SELECT run_id, negative_volume FROM ({ATTEMPT_STATS_SQL})"

DQ_GATE_SQL = f"""SELECT run_id, rows, failed_check IS NULL AS passed, failed_check,
  CASE failed_check WHEN 'non_empty' THEN 0 WHEN 'null_date' THEN null_date WHEN 'null_ticker' THEN null_ticker
    WHEN 'null_close' THEN null_close WHEN 'duplicate_keys' THEN duplicate_keys
    WHEN 'negative_close' THEN negative_close WHEN 'negative_volume' THEN negative_volume END::BIGINT AS failed_count
FROM (SELECT *, CASE WHEN rows = 0 THEN 'non_empty' WHEN null_date > 0 THEN 'null_date'
    WHEN null_ticker > 0 THEN 'null_ticker' WHEN null_close > 0 THEN 'null_close'
    WHEN duplicate_keys > 0 THEN 'duplicate_keys' WHEN negative_close > 0 THEN 'negative_close'
    WHEN negative_volume > 0 THEN 'negative_volume' END AS failed_check
  FROM ({ATTEMPT_STATS_SQL}))"""
