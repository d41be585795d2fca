"""Portfolios, tickers that move alike and volatility forecasts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from oracle import check
from pyspark.sql import functions as F

from barwise.operators import forecasts
from barwise.operators.indicators import indicators
from barwise.operators.returns import group_performance, most_alike
from barwise.plans import returns
from barwise.tables import SourceTables

DAY = dt.date(2025, 1, 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["universe_performance", "renamed_tickers"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert check(getattr(returns, name)(spark, data_dir), data_dir, getattr(returns, f"{name.upper()}_SQL"))


def made(spark, series: dict[str, list]):
    rows = [(DAY + dt.timedelta(k), ticker, r) for ticker, own in series.items() for k, r in enumerate(own) if r is not None]
    return spark.createDataFrame(rows, "date date, ticker string, daily_return double")


def test_portfolios_and_benchmarks(spark):
    """Made-up returns: a gain, a total loss, and a benchmark that also trades between and before the portfolio's days."""
    moves = made(spark, {"A": [None, 0.5, None, -1.0], "B": [None, 0.1, None, -1.0], "X": [9.0, 0.0, 1.0, -0.5], "Y": [0.1]})
    members = spark.createDataFrame([("u", "A"), ("u", "B")], "universe string, ticker string")
    benchmarks = spark.createDataFrame([("X",), ("Y",), ("X",)], "ticker string")
    rows = group_performance(moves, members, benchmarks).orderBy("benchmark", "date").collect()
    assert [(r.benchmark, r.date.day, r.members, round(r.level, 9), round(r.drawdown, 9), r.benchmark_level) for r in rows] == [
        ("X", 2, 2, 1.3, 0.0, 1.0), ("X", 4, 2, 0.0, -1.0, 1.0), ("Y", 2, 2, 1.3, 0.0, 1.0), ("Y", 4, 2, 0.0, -1.0, 1.0),
    ]
    alone = group_performance(moves, members.limit(0), benchmarks)
    assert alone.isEmpty()


def test_likeness_is_the_same_in_any_blocks(spark):
    """Made-up returns: a renamed ticker, ties between copies, a halted one, a wild jump and a short history."""
    noise = random.Random(3)
    series = {f"T{k:02}": [noise.gauss(0, 0.02) for _ in range(90)] for k in range(12)}
    series["NEW"] = [None] * 20 + series["T03"][20:]
    series |= {f"COPY{k}": list(series["T05"]) for k in range(7)}
    series["HALTED"] = [0.0] * 89 + [0.3]
    series["HALTED_ON_SHARED"] = [None] * 10 + [0.0] * 79
    series["JUMP"] = [x + 1e6 * (k == 40) for k, x in enumerate(series["T07"])]
    series["SHORT"] = series["T01"][:59]
    moves = made(spark, series)
    whole, dealt = (
        sorted(tuple(r) for r in most_alike(moves, block_tickers=size).collect()) for size in (1000, 4)
    )
    assert whole == dealt
    first = {r[0]: r[2:] for r in whole if r[1] == 1}
    assert first["NEW"] == ("T03", 1.0, 70) and first["T03"] == ("NEW", 1.0, 70)
    assert [r[2] for r in whole if r[0] == "T05"] == [f"COPY{k}" for k in range(5)]
    assert "SHORT" not in first and "HALTED_ON_SHARED" not in first and "HALTED" in first
    both = {(r[0], r[2]): r[3] for r in whole}
    assert all(both.get((b, a), value) == value for (a, b), value in both.items())


def test_no_returns_give_no_pairs(spark):
    assert most_alike(made(spark, {"A": [0.1]})).isEmpty()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecasts_beat_the_present_volatility(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = returns.forecast_volatility(spark, data_dir)
    assert check(found.select("date", "ticker", "baseline", "actual"), data_dir, returns.VOLATILITY_OUTCOMES_SQL)
    assert found.where("forecast is null or isnan(forecast) or forecast < 0").isEmpty()
    errors = forecasts.forecast_errors(found).first()
    assert errors["rows"] and errors["forecast_error"] < errors["baseline_error"]


def test_forecasts_use_nothing_later(spark, sf001):
    prices = SourceTables(spark, sf001).stored_prices
    day = dt.date(2024, 11, 15)
    tripled = F.when(F.col("date") > day, (F.col("close") * 3).cast("decimal(12,4)")).otherwise(F.col("close"))

    def forecast(table):
        rows = forecasts.volatility_rows(indicators(table))
        model = forecasts.fit_volatility(rows, returns.FORECAST_FROM)
        upto = forecasts.forecast_volatility(rows.where(F.col("date").between(returns.FORECAST_FROM, day)), model)
        return {(r.date, r.ticker): r.forecast for r in upto.collect()}

    before, after = forecast(prices), forecast(prices.withColumn("close", tripled))
    assert before and before.keys() == after.keys()
    assert all(after[key] == pytest.approx(value, rel=1e-9) for key, value in before.items())


def test_without_known_outcomes_the_baseline_is_the_forecast(spark, sf001):
    rows = forecasts.volatility_rows(indicators(SourceTables(spark, sf001).stored_prices))
    assert forecasts.fit_volatility(rows, dt.date(2000, 1, 1)) is None
    assert forecasts.forecast_volatility(rows, None).where("forecast != baseline").isEmpty()
