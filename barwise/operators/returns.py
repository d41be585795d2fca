"""What daily returns tell together: how groups of tickers perform, and which tickers move alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tickers whose series are compared in one piece; two such blocks of 10,000 days take about 80 MB a matrix.
BLOCK_TICKERS = 500
#: Correlations from running products are this exact or better where they are trusted at all.
_MARGIN = 1e-6


def _running(aggregate: Column, *keys: str) -> Column:
    """``aggregate`` over all rows of the same ``keys`` dated up to the row's own date."""
    upto = Window.partitionBy(*keys).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return aggregate.over(upto)


def group_performance(returns: DataFrame, members: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each universe as an equally weighted portfolio, once beside every benchmark.

    ``returns`` has date, ticker, daily_return; ``members`` universe and ticker; ``benchmarks`` ticker. Levels start
    at 1 before a universe's first day; a benchmark's returns count from that day on.
    """
    daily = returns.join(members.select("universe", "ticker").distinct(), "ticker").groupBy("universe", "date").agg(
        F.count("*").alias("members"), F.avg("daily_return").alias("portfolio_return")
    )
    levels = daily.withColumn("level", _running(F.product(1 + F.col("portfolio_return")), "universe"))
    peak = F.greatest(F.lit(1.0), _running(F.max("level"), "universe"))
    portfolios = levels.withColumn("drawdown", F.col("level") / peak - 1)
    # One row for each universe and benchmark, which is what the result consists of.
    pairs = daily.groupBy("universe").agg(F.min("date").alias("_first")).crossJoin(
        benchmarks.select(F.col("ticker").alias("benchmark")).distinct()
    )
    moves = returns.select(F.col("ticker").alias("benchmark"), "date", "daily_return").join(pairs, "benchmark")
    moves = moves.where(F.col("date") >= F.col("_first")).select("universe", "benchmark", "date", (1 + F.col("daily_return")).alias("_growth"))
    # A benchmark may trade on other days, so its returns take part in the running product as rows of their own.
    both = portfolios.join(pairs.drop("_first"), "universe").unionByName(moves, allowMissingColumns=True)
    growth = _running(F.product(F.coalesce("_growth", F.lit(1.0))), "universe", "benchmark")
    return both.withColumn("benchmark_level", growth).where("members is not null").select(
        "universe", "benchmark", "date", "members", "portfolio_return", "level", "drawdown", "benchmark_level"
    )


def _correlation(one: np.ndarray, other: np.ndarray) -> float | None:
    """Pearson's correlation over the days that both have, to 8 places; None if one side doesn't vary on them."""
    shared = ~(np.isnan(one) | np.isnan(other))
    x, y = one[shared], other[shared]
    if x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    exact = float(x @ y) / (np.sqrt(x @ x) * np.sqrt(y @ y))
    return float(np.copysign(np.floor(min(1.0, abs(exact)) * 1e8 + 0.5) / 1e8, exact))


def _estimates(left: np.ndarray, right: np.ndarray, least_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and correlation of each row of ``left`` with each of ``right``, by matrix products.

    Pairs with too few shared days get -inf, and those whose estimate can't be trusted +inf.
    """
    (a, held_a), (b, held_b) = (
        (np.nan_to_num(x - np.nanmean(x, axis=1, keepdims=True)), (~np.isnan(x)).astype(float)) for x in (left, right)
    )
    shared = held_a @ held_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b = a @ held_b.T, held_a @ b.T
        square_a, square_b = a**2 @ held_b.T, held_a @ (b**2).T
        spread_a, spread_b = square_a - sum_a**2 / shared, square_b - sum_b**2 / shared
        found = (a @ b.T - sum_a * sum_b / shared) / np.sqrt(spread_a * spread_b)
    trusted = (spread_a > _MARGIN * square_a) & (spread_b > _MARGIN * square_b) & np.isfinite(found)
    return shared, np.where(shared < least_shared, -np.inf, np.where(trusted, found, np.inf))


def _closest(names: list, rows: np.ndarray, others: list, columns: np.ndarray, shared, estimates, top: int) -> Iterator[tuple]:
    """For each row its ``top`` closest columns: those that estimates leave in question are measured exactly."""
    for i, name in enumerate(names):
        line = estimates[i]
        certain = np.sort(line[np.isfinite(line)])
        bar = certain[-top] - 2 * _MARGIN if len(certain) >= top else -2.0
        measured = []
        for j in np.flatnonzero(line >= bar):
            if others[j] != name and (value := _correlation(rows[i], columns[j])) is not None:
                measured.append((-value, others[j], int(shared[i, j])))
        yield from ((name, other, -value, days) for value, other, days in sorted(measured)[:top])


def most_alike(returns: DataFrame, top: int = 5, least_shared: int = 60, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """For each ticker the ``top`` others whose daily returns correlate most with its own, over the days both have.

    All pairs count. Tickers are dealt into blocks, and each task compares two blocks by matrix products, so a series
    is sent once per block. Pairs with fewer than ``least_shared`` days, or a side that never changes on them, are left
    out. Equal correlations are ordered by the other ticker's name.
    """
    point = F.struct(F.unix_date("date").alias("day"), F.col("daily_return").alias("value"))
    series = returns.groupBy("ticker").agg(F.collect_list(point).alias("_points"), F.count("*").alias("_n")).where(F.col("_n") >= least_shared)
    blocks = max(1, -(-series.count() // block_tickers))
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.select("ticker", F.col("_points.day").alias("days"), F.col("_points.value").alias("values"), block.alias("block"))
    sent = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns({
        "first": F.least("block", "_other"), "second": F.greatest("block", "_other")
    })

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ticker", ignore_index=True)
        days = np.unique(np.concatenate(group["days"].to_list()))
        matrix = np.full((len(group), len(days)), np.nan)
        for row, (own, values) in enumerate(zip(group["days"], group["values"])):
            matrix[row, np.searchsorted(days, own)] = values
        sides = [(group["ticker"][at].to_list(), matrix[at]) for at in (np.flatnonzero(group["block"] == k) for k in key)]
        (names, rows), (others, columns) = sides
        found = []
        if names and others:
            shared, estimates = _estimates(rows, columns, least_shared)
            if key[0] == key[1]:
                np.fill_diagonal(estimates, -np.inf)
            else:
                found += _closest(others, columns, names, rows, shared.T, estimates.T, top)
            found += _closest(names, rows, others, columns, shared, estimates, top)
        return pd.DataFrame(found, columns=["ticker", "other", "correlation", "shared_dates"])

    found = sent.groupBy("first", "second").applyInPandas(compare, "ticker string, other string, correlation double, shared_dates long")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "other")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("ticker", "rank", "other", "correlation", "shared_dates")
