"""Differences between table copies, lasting jumps, odd bars and quantile summaries."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from oracle import check
from pyspark.sql import functions as F

from barwise.operators import outliers
from barwise.operators.differences import table_differences
from barwise.operators.indicators import indicators
from barwise.operators.merge import BAR_VALUES
from barwise.plans import findings
from barwise.tables import SourceTables

DAY = dt.date(2025, 1, 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["warehouse_diff", "level_shifts", "rolling_median_outliers"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert check(getattr(findings, name)(spark, data_dir), data_dir, getattr(findings, f"{name.upper()}_SQL"))


def test_every_planted_difference_is_found(spark, sf001):
    first = SourceTables(spark, sf001).stored_prices
    assert table_differences(first, first, BAR_VALUES).count() == 0
    rows = first.where("open is not null").orderBy("id").limit(400).collect()
    gone, emptied, changed = (random.Random(k).sample(rows, 3) for k in (1, 2, 3))
    gone_ids, emptied_ids, changed_ids = ([r["id"] for r in x] for x in (gone, emptied, changed))
    second = first.where(~F.col("id").isin(gone_ids)).withColumns({
        "open": F.when(~F.col("id").isin(emptied_ids), F.col("open")),
        "volume": F.when(F.col("id").isin(changed_ids), F.coalesce("volume", F.lit(0)) + 1).otherwise(F.col("volume")),
    })
    want = {}
    for r in rows:
        if r["id"] in gone_ids + emptied_ids + changed_ids:
            counts = want.setdefault((r["date"].replace(day=1), r["ticker"]), [0, 0])
            counts[r["id"] not in gone_ids] += 1
    found = {(r["month"], r["ticker"]): [r["only_first"], r["changed"]] for r in table_differences(first, second, BAR_VALUES).collect()}
    assert found == want
    swapped = {(r["month"], r["ticker"]): [r["only_second"], r["changed"]] for r in table_differences(second, first, BAR_VALUES).collect()}
    assert swapped == want


def test_a_missing_value_is_not_mistaken_for_its_neighbour(spark):
    schema = "date date, ticker string, open double, high double"
    first, second = (spark.createDataFrame([(DAY, "AAA", *v)], schema) for v in ((1.0, None), (None, 1.0)))
    assert [r["changed"] for r in table_differences(first, second, ["open", "high"]).collect()] == [1]


def priced(spark, series: dict[str, list]):
    rows = [(DAY + dt.timedelta(k), ticker, close) for ticker, closes in series.items() for k, close in enumerate(closes)]
    return spark.createDataFrame(rows, "date date, ticker string, close double").withColumn("close", F.col("close").cast("decimal(12,4)"))


def test_only_lasting_jumps_are_shifts(spark):
    """Made-up prices: a split, a jump on the last possible day, a single wrong price and a close on the border."""
    series = {
        "SPLIT": [100.0] * 10 + [0.0] + [50.0] * 10,
        "SHORT": [100.0] * 10 + [50.0] * 9,
        "WRONG": [100.0] * 12 + [1000.0] + [100.0] * 12,
        "BORDER": [100.0] * 9 + [1.0] + [100.0] * 3 + [1.0] * 3 + [10.0] + [1.0] * 9,
        "EDGE": [4.0] * 10 + [16.0] * 9 + [8.0],
    }
    found = outliers.level_shifts(priced(spark, series)).collect()
    assert [(r.ticker, r.date, float(r.old_close), float(r.new_close), r.factor) for r in found] == [
        ("SPLIT", DAY + dt.timedelta(11), 100.0, 50.0, 0.5)
    ]


def test_outliers_do_not_depend_on_the_unit(spark, sf001):
    bars = SourceTables(spark, sf001).stored_prices.select("date", "ticker", F.col("close").cast("double").alias("close"))
    once, scaled = (
        {(r.date, r.ticker) for r in outliers.rolling_median_outliers(bars.withColumn("close", F.col("close") * by), ("close",)).collect()}
        for by in (1, 1024)
    )
    assert once and once == scaled


def test_bands_stay_within_their_error(spark, sf001):
    returns = {}
    for r in indicators(SourceTables(spark, sf001).stored_prices).where("daily_return is not null").collect():
        returns.setdefault(r["ticker"], []).append((r["date"], r["daily_return"]))
    rows = findings.quantile_bands(spark, sf001).collect()
    assert len(rows) == len({(t, d.replace(day=1)) for t, all_ in returns.items() for d, _ in all_})
    for r in rows:
        end = (r["month"] + dt.timedelta(32)).replace(day=1)
        known = sorted(x for date, x in returns[r["ticker"]] if date < end)
        assert r["returns"] == len(known) and r["low"] <= r["mid"] <= r["high"]
        for share, value in ((0.05, r["low"]), (0.5, r["mid"]), (0.95, r["high"])):
            below, upto = bisect.bisect_left(known, value), bisect.bisect_right(known, value)
            assert below < upto and below / len(known) <= share + 0.02 and upto / len(known) >= share - 0.02


def test_summaries_of_long_series_can_be_extended(spark):
    """Made-up returns, 4,000 a month, so that summaries no longer hold every value."""
    noise = random.Random(7)
    made = [("AAA", DAY + dt.timedelta(k % 360), noise.random()) for k in range(48_000)]
    rows = spark.createDataFrame(made, "ticker string, date date, daily_return double")
    early = outliers.extended_summaries(rows.where("date < '2025-07-01'"))
    late = outliers.extended_summaries(rows.where("date >= '2025-07-01'"), early)
    last = outliers.quantile_bands(late).orderBy(F.desc("month")).first()
    assert last["returns"] == 48_000
    assert abs(last["low"] - 0.05) < 0.02 and abs(last["mid"] - 0.5) < 0.02 and abs(last["high"] - 0.95) < 0.02
