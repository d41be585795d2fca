"""Per-ticker technical indicators as Spark window functions.

All indicators share one window specification, partitioned by ticker and
ordered by date, so the whole set costs one shuffle on ``ticker`` and one
sort; moving averages, the daily return, the rolling volatility and the RSI
sums are window nodes stacked on that sort. Frames count rows, not days.

RSI as weighted running sums
----------------------------
Wilder's smoothing ``A(t) = ((n - 1) * A(t-1) + x(t)) / n`` is linear, so it
unrolls into ``A(t) = sum_i x(i) * c**(t - e(i))`` (up to a constant factor)
with decay ``c = (n - 1) / n`` and an exponent ``e(i)`` that encodes the
seeding of each variant. RSI is a ratio of the gain and loss averages, which
share that decay, so any common factor cancels and the recurrence becomes
two running sums over rows. Their weights ``r**e(i)`` with ``r = 1 / c``
would overflow a double after some thousand rows, so rows are grouped into
segments of ``segment_rows`` and every segment is weighted relative to its
own first row. What earlier segments contribute is carried forward with the
factor ``c**segment_rows``; carries from three or more segments back are
below ``c**(3 * segment_rows)``, far under double precision. The result is
exact to floating-point accuracy on series of any length, and it stays
inside the JVM: no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize

RSI_METHODS = ("wilder", "adjusted", "recursive")
MART_COLUMNS = ["date", "ticker", "close", "ma7", "ma30", "rsi14", "daily_return", "volatility"]

_MAX_LOG_WEIGHT = 600.0  # largest ln(weight) inside a segment; e**600 leaves room for prices and row counts


def price_history(stored_prices: DataFrame) -> DataFrame:
    """Rows with a close, close as DOUBLE: the series the indicators run over."""
    return stored_prices.where(F.col("close").isNotNull()).select(
        "date", "ticker", F.col("close").cast("double").alias("close")
    )


def default_segment_rows(length: int) -> int:
    ln_r = math.log(length / (length - 1))
    return max(64, min(8192, int(_MAX_LOG_WEIGHT / ln_r) - length))


def _ordered(order_col: str, series: tuple[str, ...] = ("ticker",)) -> Window:
    return Window.partitionBy(*series).orderBy("_seg", order_col)


def with_row_index(
    df: DataFrame, order_col: str = "date", segment_rows: int = 8192, series: tuple[str, ...] = ("ticker",)
) -> DataFrame:
    """Adds the 0-based row index per series (by default per ticker) and the segment it falls in."""
    idx = F.row_number().over(Window.partitionBy(*series).orderBy(order_col)) - 1
    return df.withColumn("_i", idx).withColumn("_seg", F.floor(F.col("_i") / F.lit(segment_rows)))


def _rsi(
    df: DataFrame,
    method: str,
    length: int,
    segment_rows: int,
    order_col: str,
    out: str,
    keep_scale: bool = False,
    series: tuple[str, ...] = ("ticker",),
) -> DataFrame:
    if method not in RSI_METHODS:
        raise ValueError(f"unknown RSI method {method!r}; use one of {RSI_METHODS}")
    w = _ordered(order_col, series)
    w_seg = Window.partitionBy(*series, "_seg").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    r = length / (length - 1)
    carry = (1.0 / r) ** segment_rows

    i = F.col("_i")
    if method == "wilder":
        exponent = F.greatest(i, F.lit(length))
        first = length
    else:
        exponent = i
        first = length if method == "adjusted" else 1
    multiplier = F.when(i == 1, F.lit(float(length))).otherwise(F.lit(1.0)) if method == "recursive" else F.lit(1.0)
    weight = multiplier * F.pow(F.lit(r), exponent - F.col("_seg") * F.lit(segment_rows))

    d = F.col("_d")
    gain = F.greatest(d, F.lit(0.0))
    move = F.abs(d)
    seg_end = ((i + 1) % F.lit(segment_rows)) == 0

    df = df.withColumns({
        "_lg": F.sum(gain * weight).over(w_seg),
        "_la": F.sum(move * weight).over(w_seg),
    })
    df = df.withColumns({
        "_eg": F.when(seg_end, F.col("_lg")),
        "_ea": F.when(seg_end, F.col("_la")),
    })
    # At the end of each segment: what all rows up to it contribute at the next segment's start.
    df = df.withColumns({
        "_pg0": F.last("_eg", ignorenulls=True).over(before),
        "_pa0": F.last("_ea", ignorenulls=True).over(before),
    })
    df = df.withColumns({
        "_fg": F.when(seg_end, F.lit(carry) * (F.col("_lg") + F.lit(carry) * F.coalesce("_pg0", F.lit(0.0)))),
        "_fa": F.when(seg_end, F.lit(carry) * (F.col("_la") + F.lit(carry) * F.coalesce("_pa0", F.lit(0.0)))),
    })
    df = df.withColumns({
        "_pg": F.coalesce(F.last("_fg", ignorenulls=True).over(before), F.lit(0.0)),
        "_pa": F.coalesce(F.last("_fa", ignorenulls=True).over(before), F.lit(0.0)),
    })
    num = F.coalesce(F.col("_lg"), F.lit(0.0)) + F.col("_pg")
    den = F.coalesce(F.col("_la"), F.lit(0.0)) + F.col("_pa")
    allowed = (i >= first) & (F.col("_n") >= length) & (den > 0)
    rsi = F.when(allowed, F.lit(100.0) * num / den)
    df = df.withColumn(out, rsi)
    if keep_scale:
        # Gain plus loss average, in price units: the decay relative to the segment start times the sums.
        local = i - F.col("_seg") * F.lit(segment_rows)
        df = df.withColumn("_rsi_scale", F.pow(F.lit(1.0 / r), local) * den / F.lit(float(length)))
    return df.drop("_lg", "_la", "_eg", "_ea", "_pg0", "_pa0", "_fg", "_fa", "_pg", "_pa")


def with_indicators(
    history: DataFrame,
    *,
    rsi_method: str = "wilder",
    length: int = 14,
    segment_rows: int | None = None,
    order_col: str = "date",
    columns: tuple[str, ...] = ("ma7", "ma30", "daily_return", "volatility", "rsi14"),
    keep_row_index: bool = False,
    keep_rsi_scale: bool = False,
    extra_rsi: dict[str, str] | None = None,
    series: tuple[str, ...] = ("ticker",),
) -> DataFrame:
    """Adds the requested indicators to a per-ticker series of (ticker, ``order_col``, close).

    ma7 / ma30: mean close of this and up to 6 / 29 previous rows.
    daily_return: close over the previous row's close, minus 1; NULL on the
    first row and after a zero close. volatility: sample standard deviation
    of the non-NULL returns in this and the 29 previous rows. rsi14: the
    ``length``-period RSI by ``rsi_method`` (see the module notes); NULL on
    every row of a ticker with fewer than ``length`` rows. ``extra_rsi`` maps
    further output columns to RSI methods, computed in the same window pass.
    ``series`` names the columns that identify one series (the ticker by
    default; for example ticker and batch to treat each batch on its own).
    """
    segment_rows = segment_rows or default_segment_rows(length)
    df = with_row_index(history, order_col, segment_rows, series)
    w = _ordered(order_col, series)
    prev = F.lag("close").over(w)
    df = df.withColumns({
        "ma7": F.avg("close").over(w.rowsBetween(-6, 0)),
        "ma30": F.avg("close").over(w.rowsBetween(-29, 0)),
        "daily_return": F.try_divide(F.col("close"), prev) - F.lit(1.0),
        "_d": F.col("close") - prev,
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*series)),
    })
    df = df.withColumn("volatility", F.stddev_samp("daily_return").over(w.rowsBetween(-29, 0)))
    if "rsi14" in columns:
        df = _rsi(df, rsi_method, length, segment_rows, order_col, "rsi14", keep_rsi_scale, series)
    for out, method in (extra_rsi or {}).items():
        df = _rsi(df, method, length, segment_rows, order_col, out, series=series)
    drop = [c for c in ("ma7", "ma30", "daily_return", "volatility") if c not in columns]
    if not keep_row_index:
        drop.append("_i")
    return df.drop("_d", "_n", "_seg", *drop)


def indicators(stored_prices: DataFrame, rsi_method: str = "wilder") -> DataFrame:
    """The eight mart columns for every stored row with a close."""
    return project_mart(with_indicators(price_history(stored_prices), rsi_method=rsi_method))


def rsi_series(series: DataFrame, order_col: str, method: str = "wilder", length: int = 14) -> DataFrame:
    """RSI over per-ticker series of any length ordered by ``order_col`` (for example a row number)."""
    return with_indicators(series, rsi_method=method, length=length, order_col=order_col, columns=("rsi14",))


def project_mart(df: DataFrame) -> DataFrame:
    return df.select(*MART_COLUMNS)


def rsi_min_history(stored_prices: DataFrame, length: int = 14) -> DataFrame:
    """Per ticker: rows with a close, and whether that is enough for an RSI."""
    counts = price_history(stored_prices).groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("rsi_allowed", F.col("rows") >= length)


def sort_bars(stored_prices: DataFrame) -> DataFrame:
    """Every stored row with its 1-based position in (ticker, date) order.

    A window over one global ordering would run in a single task, so the
    position is built from a range-partitioned sort instead: each row's rank
    inside its sorted partition plus the sizes of all earlier partitions. The
    size table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data.
    """
    bars = stored_prices.select("date", "ticker", F.col("close").cast("double").alias("close"))
    ordered = (
        bars.repartitionByRange("ticker", "date")
        .sortWithinPartitions("ticker", "date")
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition index << 33) + position within the partition.
    # Range bounds come from a sample, so rows and sizes must both read one stored partitioning.
    local = materialize(ordered.withColumn("_r", F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33) + 1))
    sizes = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_p", "_offset")
    return local.join(F.broadcast(offsets), "_p").select(
        "date", "ticker", "close", (F.col("_offset") + F.col("_r")).cast("long").alias("seq")
    )
