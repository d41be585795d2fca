"""The quality gate and the pre-write constraint checks.

All checks of a batch are fused into one aggregation. Duplicate keys are
counted in two steps: rows and the set of their days, one bit each, per
``(batch, ticker, month)``, then the surplus per batch. Spark pre-aggregates
both map-side, so a hot key or a large batch never gathers its rows in one
task, and a month of rows moves as one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.storage import MART_VALUE_COLUMNS, RAW_PRICE_COLUMNS, decimal_overflows, long_overflows

# Checks of the gate, in the order they are applied; the first failing one is reported.
GATE_CHECKS = [
    "non_empty",
    "null_date",
    "null_ticker",
    "null_close",
    "duplicate_keys",
    "negative_close",
    "negative_volume",
]

STAT_COLUMNS = ["rows", "null_date", "null_ticker", "null_close", "duplicate_keys", "negative_close", "negative_volume"]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def batch_stats(bars: DataFrame, batch_key: str | list[str]) -> DataFrame:
    """Per batch: rows, NULL key parts and closes, surplus keys, negative closes and volumes."""
    keys = [batch_key] if isinstance(batch_key, str) else list(batch_key)
    day = F.expr("shiftleft(1, dayofmonth(date) - 1)")
    per_month = bars.groupBy(*keys, "ticker", F.trunc("date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_or(day).alias("_days"),
        _count_if(F.col("close").isNull()).alias("null_close"),
        _count_if(F.col("close") < 0).alias("negative_close"),
        _count_if(F.col("volume") < 0).alias("negative_volume"),
    )
    distinct = F.coalesce(F.bit_count("_days"), F.lit(1))  # rows without a date share one key
    return per_month.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("_month").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_date"),
        F.sum(F.when(F.col("ticker").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_ticker"),
        F.sum("null_close").cast("long").alias("null_close"),
        (F.sum("n") - F.sum(distinct)).cast("long").alias("duplicate_keys"),
        F.sum("negative_close").cast("long").alias("negative_close"),
        F.sum("negative_volume").cast("long").alias("negative_volume"),
    )


def run_batches(files: DataFrame, bars: DataFrame) -> DataFrame:
    """Stats for every run attempt that has at least one landed file, empty batches included."""
    attempts = files.select("run_id").distinct()
    stats = batch_stats(bars, "run_id")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in STAT_COLUMNS]
    return attempts.join(stats, "run_id", "left").select("run_id", *filled)


def gate_report(stats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Apply the checks in order: rows, passed, first failing check and its count."""
    keys = keys or ["run_id"]
    counts = {c: F.col(c) for c in GATE_CHECKS if c != "non_empty"}
    fails = [(F.col("rows") == 0, "non_empty", F.lit(0).cast("long"))] + [
        (counts[c] > 0, c, counts[c]) for c in GATE_CHECKS if c != "non_empty"
    ]
    check = F.lit(None).cast("string")
    count = F.lit(None).cast("long")
    for cond, name, value in reversed(fails):
        check = F.when(cond, F.lit(name)).otherwise(check)
        count = F.when(cond, value).otherwise(count)
    return stats.select(
        *keys,
        "rows",
        check.isNull().alias("passed"),
        check.alias("failed_check"),
        count.alias("failed_count"),
    )


def _reason() -> Column:
    """The first row rule that a bar breaks, NULL if none."""
    rules = [
        (F.col("date").isNull(), "null_date"),
        (F.col("ticker").isNull(), "null_ticker"),
        (F.col("close").isNull(), "null_close"),
        (F.col("close") < 0, "negative_close"),
        (F.col("volume") < 0, "negative_volume"),
    ]
    reason = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def quarantine(bars: DataFrame) -> DataFrame:
    """Bars that break a row rule, with the first rule that applies as the reason."""
    return bars.withColumn("reason", _reason()).where(F.col("reason").isNotNull())


def clean_bars(bars: DataFrame) -> DataFrame:
    """The bars that break no row rule."""
    return bars.where(
        F.col("date").isNotNull()
        & F.col("ticker").isNotNull()
        & F.col("close").isNotNull()
        & (F.col("close") >= 0)
        & ~F.coalesce(F.col("volume") < 0, F.lit(False))
    )


def set_aside(bars: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all bars in one pass, those that break a row rule apart from the clean ones.

    Both are partitions of one Parquet table, so rejected rows stay queryable
    next to the bars that are ready to load. Returns the rejected bars, with
    their reason, and the clean ones.
    """
    judged = bars.withColumn("reason", _reason())
    schema = judged.withColumn("rejected", F.lit(True)).schema
    judged.withColumn("rejected", F.col("reason").isNotNull()).write.mode("errorifexists").partitionBy("rejected").parquet(path)
    written = bars.sparkSession.read.schema(schema).parquet(path)
    return written.where("rejected").drop("rejected"), written.where("not rejected").drop("rejected", "reason")


def constraint_report(bars: DataFrame, max_ticker_chars: int = 20, extra: list | None = None) -> DataFrame:
    """One row: NULL key parts, over-long tickers and surplus keys; ok when all are zero.

    ``extra`` adds aggregates over the distinct keys to the same pass (for
    example the set of months a batch touches).
    """
    per_key = bars.groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("n"))
    report = per_key.agg(
        *(extra or []),
        F.sum(F.when(F.col("date").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_date"),
        F.sum(F.when(F.col("ticker").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_ticker"),
        F.sum(F.when(F.char_length("ticker") > max_ticker_chars, F.col("n")).otherwise(0)).cast("long").alias("long_ticker"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("duplicate_keys"),
    )
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["null_date", "null_ticker", "long_ticker", "duplicate_keys"]]
    out = report.select(*filled, *[c for c in report.columns if c not in ("null_date", "null_ticker", "long_ticker", "duplicate_keys")])
    return out.withColumn(
        "ok", (F.col("null_date") + F.col("null_ticker") + F.col("long_ticker") + F.col("duplicate_keys")) == 0
    )


def fits_storage(max_ticker_chars: int = 20) -> Column:
    """Whether the values of a bar fit the raw table's types."""
    fits = (F.char_length("ticker") <= max_ticker_chars) & ~F.coalesce(long_overflows(F.col("volume")), F.lit(False))
    for c, precision in RAW_PRICE_COLUMNS.items():
        fits = fits & ~F.coalesce(decimal_overflows(F.col(c), precision), F.lit(False))
    return fits


def fits_metrics() -> Column:
    """Whether the values of a metric row fit the metric table's types."""
    return ~reduce(Column.__or__, [decimal_overflows(F.col(c), precision) for c, precision in MART_VALUE_COLUMNS.items()])


def overflow_report(bars: DataFrame) -> DataFrame:
    """One row: bars whose prices or volume would not fit the stored types; ok when none."""
    price_bad = F.lit(False)
    for c, precision in RAW_PRICE_COLUMNS.items():
        price_bad = price_bad | F.coalesce(decimal_overflows(F.col(c), precision), F.lit(False))
    volume_bad = F.coalesce(long_overflows(F.col("volume")), F.lit(False))
    return bars.agg(
        _count_if(price_bad).alias("price_overflow"), _count_if(volume_bad).alias("volume_overflow")
    ).select(
        F.coalesce("price_overflow", F.lit(0)).cast("long").alias("price_overflow"),
        F.coalesce("volume_overflow", F.lit(0)).cast("long").alias("volume_overflow"),
    ).withColumn("ok", (F.col("price_overflow") + F.col("volume_overflow")) == 0)


def require_ok(report: DataFrame, what: str):
    """Raise ValueError unless a one-row check report says ok (a single-row action); return the row."""
    row = report.first()
    if row is None or not row["ok"]:
        raise ValueError(f"{what} failed: {row.asDict() if row else 'no report'}")
    return row
