"""What stands out in a ticker's own series: lasting price jumps, single odd bars and the usual range of its returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHIFT_ROWS = 10
NEIGHBOURS = 15
#: A value is odd beyond three standard deviations, which a median absolute deviation times this estimates.
OUTLIER_SPREADS = 3 * 1.4826
#: Size of a quantile summary. Its rank error is about 0.3 %.
SUMMARY_SIZE = 1000


def level_shifts(prices: DataFrame, rows: int = SHIFT_ROWS) -> DataFrame:
    """Closes at least twice or at most half the ticker's previous one, if the ``rows`` before and from then on stay apart.

    The border between both levels is the geometric mean of the two closes. Closes are compared with it by their
    squares, which decimals hold exactly. Rows without a positive close don't count.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    before, after = w.rowsBetween(-rows, -1), w.rowsBetween(0, rows - 1)
    frames = {
        "old_close": F.lag("close").over(w),
        "_n": F.count("close").over(before), "_m": F.count("close").over(after),
        "_low": F.min("close").over(before), "_high": F.max("close").over(before),
        "_floor": F.min("close").over(after), "_top": F.max("close").over(after),
    }
    priced = prices.where("close > 0").select("ticker", "date", "close").withColumns(frames)
    border = F.col("old_close") * F.col("close")

    def square(name: str) -> Column:
        return F.col(name) * F.col(name)

    up = (F.col("close") >= 2 * F.col("old_close")) & (square("_high") < border) & (square("_floor") > border)
    down = (2 * F.col("close") <= F.col("old_close")) & (square("_low") > border) & (square("_top") < border)
    factor = F.col("close").cast("double") / F.col("old_close").cast("double")
    return priced.where((F.col("_n") == rows) & (F.col("_m") == rows) & (up | down)).select(
        "ticker", "date", "old_close", F.col("close").alias("new_close"), factor.alias("factor")
    )


def _median(ordered: Column) -> Column:
    """The middle of a sorted array, or the mean of its two middle values."""
    half = F.floor(F.size(ordered) / 2).cast("int")
    return F.when(F.size(ordered) % 2 == 1, F.get(ordered, half)).otherwise((F.get(ordered, half - 1) + F.get(ordered, half)) / 2)


def rolling_median_outliers(bars: DataFrame, measures: tuple[str, ...] = ("close", "volume"), neighbours: int = NEIGHBOURS) -> DataFrame:
    """Values far from the median of the ticker's rows around them, each measure over the rows that have it."""
    pairs = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    near = Window.partitionBy("ticker", "measure").orderBy("date").rowsBetween(-neighbours, neighbours)
    values = bars.select("date", "ticker", pairs).where("value is not null").withColumn("_near", F.sort_array(F.collect_list("value").over(near)))
    centred = values.withColumn("median", _median(F.col("_near")))
    apart = F.sort_array(F.transform("_near", lambda x: F.abs(x - F.col("median"))))
    found = centred.withColumn("spread", F.element_at(F.transform(F.array(apart), _median), 1))
    odd = F.abs(F.col("value") - F.col("median")) > OUTLIER_SPREADS * F.col("spread")
    return found.where(odd).select("date", "ticker", "measure", "value", "median", "spread")


def extended_summaries(returns: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per ticker and month of ``returns``: number and quantile summary of all its returns up to that month's end.

    The summaries of ``earlier`` months are continued from the last one; the returns behind them aren't needed again.
    """
    monthly = returns.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count("daily_return").alias("returns"), F.kll_sketch_agg_double("daily_return", F.lit(SUMMARY_SIZE)).alias("summary")
    )
    step = F.struct("month", "returns", "summary")
    months = monthly.groupBy("ticker").agg(F.sort_array(F.collect_list(step)).alias("months"))
    if earlier is None:
        months = months.withColumn("last", F.lit(None).cast("struct<month:date,returns:bigint,summary:binary>"))
    else:
        months = months.join(earlier.groupBy("ticker").agg(F.max_by(step, "month").alias("last")), "ticker", "left")

    def extend(done: Column, new: Column) -> Column:
        last = F.coalesce(F.try_element_at(done, F.lit(-1)), F.col("last"))
        summary = F.when(last.isNull(), new["summary"]).otherwise(F.kll_sketch_merge_double(last["summary"], new["summary"]))
        total = new["returns"] + F.coalesce(last["returns"], F.lit(0))
        return F.concat(done, F.array(F.struct(new["month"].alias("month"), total.alias("returns"), summary.alias("summary"))))

    none = F.array().cast("array<struct<month:date,returns:bigint,summary:binary>>")
    return months.select("ticker", F.inline(F.aggregate("months", none, extend)))


def quantile_bands(summaries: DataFrame) -> DataFrame:
    """The 5 %, 50 % and 95 % quantiles that the summaries hold; each is one of the returns."""
    shares = {"low": 0.05, "mid": 0.5, "high": 0.95}
    return summaries.select(
        "ticker", "month", "returns", *[F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias(c) for c, p in shares.items()]
    )
