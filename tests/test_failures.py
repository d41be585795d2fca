"""Failures must stop a load before any write and never turn a value into NULL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators import quality as Q
from barwise.operators.merge import quantize_mart, quantize_raw
from barwise.session import scratch_root
from barwise.sources.warehouse import PRICES, seeded_warehouse
from barwise.tables import SourceTables


def _mart_rows(spark, daily_return):
    rows = [(dt.date(2025, 1, 2), "AAA", 1.0, 1.0, 1.0, 50.0, daily_return, 0.1)]
    schema = "date date, ticker string, close double, ma7 double, ma30 double, rsi14 double, daily_return double, volatility double"
    return spark.createDataFrame(rows, schema)


def test_a_return_too_large_for_its_decimal_fails_the_job(spark):
    assert quantize_mart(_mart_rows(spark, 9999.99994)).first()["daily_return"] is not None
    with pytest.raises(Exception, match="does not fit decimal"):
        quantize_mart(_mart_rows(spark, 9999.99995)).collect()


def test_overflowing_prices_and_volumes_are_counted(spark):
    rows = [
        (dt.date(2025, 1, 2), "AAA", 1.0, 1.0, 1.0, 99999999.99995, 1.0, 1.0),
        (dt.date(2025, 1, 3), "AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1e19),
        (dt.date(2025, 1, 6), "AAA", 1.0, 1.0, 1.0, 99999999.9999, 1.0, 9.2e18),
    ]
    schema = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"
    report = Q.overflow_report(spark.createDataFrame(rows, schema)).first()
    assert (report["price_overflow"], report["volume_overflow"], report["ok"]) == (1, 1, False)


def test_a_refused_upsert_leaves_the_table_unchanged(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = seeded_warehouse(spark, f"{scratch_root(spark)}/wh", t.stored_prices, t.stored_metrics)
    before = sorted(map(tuple, wh.read(PRICES.name).collect()))
    # A made-up batch that repeats a key: the constraint check refuses it.
    row = (dt.date(2024, 12, 2), "AAA.QM", 1.0, 1.0, 1.0, 1.0, 1.0, 10.0)
    schema = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"
    batch = quantize_raw(spark.createDataFrame([row, row], schema))
    with pytest.raises(ValueError, match="constraints"):
        wh.upsert(PRICES.name, batch, dt.datetime(2025, 1, 1))
    long_ticker = quantize_raw(spark.createDataFrame([(row[0], "X" * 21, *row[2:])], schema))
    with pytest.raises(ValueError, match="constraints"):
        wh.upsert(PRICES.name, long_ticker, dt.datetime(2025, 1, 1))
    with pytest.raises(Exception, match="does not fit"):
        too_big = spark.createDataFrame([(row[0], "AAA.QM", 1.0, 1.0, 1.0, 1e9, 1.0, 10.0)], schema)
        wh.upsert(PRICES.name, quantize_raw(too_big), dt.datetime(2025, 1, 1))
    assert sorted(map(tuple, wh.read(PRICES.name).collect())) == before


def test_constraint_report_counts_each_problem(spark):
    rows = [
        (None, "AAA", 1.0, 1.0),
        (dt.date(2025, 1, 2), None, 1.0, 1.0),
        (dt.date(2025, 1, 2), "É" * 20, 1.0, 1.0),
        (dt.date(2025, 1, 2), "É" * 21, 1.0, 1.0),
        (dt.date(2025, 1, 3), "AAA", 1.0, 1.0),
        (dt.date(2025, 1, 3), "AAA", 2.0, 1.0),
        (dt.date(2025, 1, 3), "AAA", 3.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "date date, ticker string, close double, volume double")
    r = Q.constraint_report(df).first()
    assert (r["null_date"], r["null_ticker"], r["long_ticker"], r["duplicate_keys"], r["ok"]) == (1, 1, 1, 2, False)
    assert Q.constraint_report(df.where(F.lit(False))).first()["ok"]


def test_an_id_collision_refuses_the_write(spark):
    from barwise.functions.storage import key_id

    schema = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"
    new_key = spark.createDataFrame([(dt.date(2025, 1, 2), "NEW.QM", 1.0, 1.0, 1.0, 1.0, 1.0, 10.0)], schema)
    taken = new_key.select(key_id(F.col("date"), F.col("ticker")).alias("id")).first()["id"]
    # A made-up stored row that already holds the id the new key would get.
    stored = spark.createDataFrame(
        [(taken, dt.date(2025, 1, 3), "OLD.QM", None, None, None, 2.0, None, None, None)],
        "id long, date date, ticker string, open double, high double, low double, close double, adj_close double, volume long, ingested_at timestamp_ntz",
    )
    metrics = spark.createDataFrame([], "id long, date date, ticker string")
    wh = seeded_warehouse(spark, f"{scratch_root(spark)}/wh", stored, metrics.selectExpr(
        "id", "date", "ticker", "cast(null as double) close", "cast(null as double) ma7", "cast(null as double) ma30",
        "cast(null as double) rsi14", "cast(null as double) daily_return", "cast(null as double) volatility",
        "cast(null as timestamp_ntz) processed_at",
    ))
    with pytest.raises(ValueError, match="already in use"):
        wh.upsert(PRICES.name, quantize_raw(new_key), dt.datetime(2025, 2, 1))
    assert [tuple(r) for r in wh.read(PRICES.name).select("id", "ticker").collect()] == [(taken, "OLD.QM")]
