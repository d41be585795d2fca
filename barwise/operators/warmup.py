"""Indicators for a recent range from a bounded warm-up instead of the whole history.

Only the rows from ``start - warmup_days`` on are sorted and windowed, so the
cost follows the reporting range plus a fixed warm-up, not the age of the
table. Moving averages, returns and volatility look back at most 30 rows and
are exact once the warm-up holds 30 rows before ``start``. Wilder's RSI has
infinite memory; starting it late changes each average by at most
``c**(k - n) * R`` at local row ``k`` (decay ``c = (n - 1) / n``, ``R`` the
ticker's close range, which bounds every gain and loss). That moves the RSI
by at most ``100 * e / (S - 2e)`` with ``S`` the warm-up's gain-plus-loss
average. Each row is checked against that bound; a ticker with any row
outside the tolerance, or with too short a warm-up, is recomputed over its
full history. The result is therefore within the tolerance everywhere, and
NULL exactly where the full-history RSI is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.indicators import MART_COLUMNS, price_history, with_indicators
from barwise.session import materialize

_LOOKBACK_ROWS = 30


def warmup_indicators(
    stored_prices: DataFrame,
    start: dt.date,
    warmup_days: int = 400,
    tolerance: float = 0.01,
    length: int = 14,
) -> DataFrame:
    history = price_history(stored_prices)
    warm_start = start - dt.timedelta(days=warmup_days)
    stats = history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_total"),
        F.min("date").alias("_first"),
        (F.max("close") - F.min("close")).alias("_range"),
    )
    window = history.where(F.col("date") >= F.lit(warm_start))
    local = with_indicators(window, length=length, keep_row_index=True, keep_rsi_scale=True)
    local = local.where(F.col("date") >= F.lit(start)).join(stats, "ticker")
    decay = (length - 1) / length
    err = F.pow(F.lit(decay), F.col("_i") - F.lit(length)) * F.col("_range")
    scale = F.col("_rsi_scale")
    bound = F.lit(100.0) * err / (scale - F.lit(2.0) * err)
    truncated = F.col("_first") < F.lit(warm_start)
    row_ok = (
        ~truncated
        | (
            (F.col("_i") >= F.lit(_LOOKBACK_ROWS))
            & (F.col("_total") >= F.lit(length))
            & (scale > F.lit(2.0) * err)
            & (bound <= F.lit(tolerance / 2))
        )
    )
    checked = materialize(local.withColumn("_ok", row_ok))
    redo = checked.groupBy("ticker").agg(F.min(F.col("_ok").cast("int")).alias("_all_ok")).where(F.col("_all_ok") == 0)
    kept = checked.join(redo.select("ticker"), "ticker", "left_anti").select(*MART_COLUMNS)
    full = with_indicators(history.join(redo.select("ticker"), "ticker", "left_semi"), length=length)
    redone = full.where(F.col("date") >= F.lit(start)).select(*MART_COLUMNS)
    return kept.unionByName(redone)
