"""Analyses against their reference SQL, and positions on data of several partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.operators.deliveries import bars_known_at, bar_versions
from barwise.operators.indicators import sort_bars
from barwise.plans import  loads
from barwise.sources.landed import landed_bars


def test_positions_are_gapless_over_a_million_rows(spark, tmp_path):
    bars = spark.range(1_000_000).select(
        F.date_add(F.lit("1900-01-01").cast("date"), (F.col("id") % 5000).cast("int")).alias("date"),
        F.concat(F.lit("T"), F.pmod(F.xxhash64(F.floor(F.col("id") / 5000)), F.lit(10**9)).cast("string")).alias("ticker"),
        F.rand(1).cast("decimal(12,4)").alias("close"),
    )
    sort_bars(bars).write.parquet(f"{tmp_path}/out")
    out = spark.read.parquet(f"{tmp_path}/out")
    plain = F.row_number().over(Window.orderBy("ticker", "date"))
    assert out.count() == 1_000_000 and out.withColumn("_plain", plain).where("seq != _plain").count() == 0


def test_known_bars_equal_a_double_loop(spark):
    """Made-up versions and requests, with open ends, unbounded ranges, NULL and unknown tickers."""
    noise, day, start = random.Random(5), dt.date(2025, 1, 20), dt.datetime(2025, 2, 1)
    versions = []
    for ticker in ("AAA", "BBB"):
        for k in range(60):
            times = sorted(noise.sample(range(100), 3))
            ends = [start + dt.timedelta(hours=h) for h in times[1:]] + [None]
            versions += [(day + dt.timedelta(k), ticker, start + dt.timedelta(hours=a), b, float(a)) for a, b in zip(times, ends)]
    tickers = [["AAA", "AAA", None], ["BBB", "CCC"], ["aaa"], ["AAA", "BBB"]]
    requests = [
        (k, start + dt.timedelta(hours=noise.randrange(100)), tickers[k % 4], day + dt.timedelta(noise.randrange(-9, 50)), day + dt.timedelta(noise.randrange(50, 70)))
        for k in range(20)
    ] + [(99, start + dt.timedelta(hours=50), ["AAA"], dt.date(1, 1, 1), dt.date(9999, 12, 31))]
    left = spark.createDataFrame(versions, "date date, ticker string, valid_from timestamp_ntz, valid_to timestamp_ntz, close double")
    left = left.selectExpr("*", *[f"close {c}" for c in ("open", "high", "low", "adj_close", "volume")])
    right = spark.createDataFrame(requests, "run_id long, known_at timestamp_ntz, tickers array<string>, range_start date, range_end date")
    known = bars_known_at(left, right)
    want = {
        (run, date, ticker, begin)
        for run, at, names, first, last in requests
        for date, ticker, begin, end, _ in versions
        if ticker in names and first <= date < last and begin <= at and (end is None or at < end)
    }
    found = [(r.run_id, r.date, r.ticker, r.valid_from) for r in known.collect()]
    assert len(found) == len(want) and set(found) == want
    assert "NestedLoop" not in known._jdf.queryExecution().toString()


def test_huge_prices_keep_their_value_in_versions(spark):
    bar = (dt.date(2025, 1, 2), "AAA", dt.datetime(2025, 1, 3), 1, 1, *[3e27] * 5, 1.5)
    schema = "date date, ticker string, delivered_at timestamp_ntz, file_id long, line_no int, open double, high double, low double, close double, adj_close double, volume double"
    found = bar_versions(spark.createDataFrame([bar], schema)).first()
    assert found["close"] == 3e27 and found["volume"] == 2
