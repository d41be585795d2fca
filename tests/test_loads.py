"""Load jobs: reference SQL where values are fixed, laws where they are not (ids, repeats)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from barwise.operators.indicators import indicators, price_history, with_indicators
from barwise.operators.merge import quantize_raw
from barwise.plans import loads
from barwise.session import scratch_root
from barwise.sources.warehouse import PRICES, seeded_warehouse
from barwise.tables import SourceTables
from oracle import assert_rows_match, check, duckdb_result

CASES = {
    "merge_by_key": (loads.merge_by_key, loads.MERGE_BY_KEY_SQL),
    "audit_stamp": (loads.audit_stamp, loads.AUDIT_STAMP_SQL),
    "repair_mart_history": (loads.repair_mart_history, loads.REPAIR_MART_HISTORY_SQL),
    "restate_history": (loads.restate_history, loads.RESTATE_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    check(job(spark, data_dir), data_dir, sql)


def _without_id(df):
    return df.drop("id")


def test_upsert_raw_prices_values_and_ids(spark, sf001):
    out = loads.upsert_raw_prices(spark, sf001)
    cols, rows = duckdb_result(sf001, loads.UPSERT_RAW_PRICES_VALUES_SQL)
    got = _without_id(out)
    assert_rows_match(got.columns, [tuple(r) for r in got.collect()], cols, rows)
    stored = SourceTables(spark, sf001).stored_prices.select("date", "ticker", F.col("id").alias("old"))
    joined = out.join(stored, ["date", "ticker"], "left")
    assert joined.where(F.col("old").isNotNull() & (F.col("old") != F.col("id"))).count() == 0
    assert out.where(F.col("id").isNull()).count() == 0
    assert out.select("id").distinct().count() == out.count()


def test_upsert_mart_metrics_values(spark, sf001):
    out = loads.upsert_mart_metrics(spark, sf001)
    cols, rows = duckdb_result(sf001, loads.UPSERT_MART_METRICS_VALUES_SQL)
    got = _without_id(out)
    assert_rows_match(got.columns, [tuple(r) for r in got.collect()], cols, rows)
    assert out.select("id").distinct().count() == out.count()


def test_surrogate_ids_depend_on_the_key_alone(spark, sf001):
    first = loads.surrogate_id(spark, sf001)
    second = loads.surrogate_id(spark, sf001)
    assert first.where("is_new").count() > 0
    diff = first.join(second.withColumnRenamed("id", "id2"), ["date", "ticker"]).where(F.col("id") != F.col("id2"))
    assert diff.count() == 0


def test_raw_upsert_is_idempotent_and_keeps_other_months(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = seeded_warehouse(spark, f"{scratch_root(spark)}/wh", t.stored_prices, t.stored_metrics)
    batch = quantize_raw(loads.january_batch(t))
    wh.upsert(PRICES.name, batch, loads.RAW_RUN_TS)
    once = sorted(tuple(r) for r in wh.read(PRICES.name).collect())
    wh.upsert(PRICES.name, batch, loads.RAW_RUN_TS)
    twice = sorted(tuple(r) for r in wh.read(PRICES.name).collect())
    assert once == twice
    months = {r[0] for r in batch.select(F.date_format("date", "yyyy-MM")).distinct().collect()}
    untouched = t.stored_prices.where(~F.date_format("date", "yyyy-MM").isin(list(months)))
    after = wh.read(PRICES.name).where(~F.date_format("date", "yyyy-MM").isin(list(months)))
    assert sorted(tuple(r) for r in untouched.collect()) == sorted(tuple(r) for r in after.collect())


def test_metric_records_round_trip(spark, sf001):
    records = loads.write_json_records(spark, sf001)
    metrics = SourceTables(spark, sf001).stored_metrics
    expected = {r["id"]: r for r in metrics.collect()}
    rows = records.collect()
    assert len(rows) == len(expected)
    for r in rows[:2000]:
        obj = json.loads(r["record"])
        assert sorted(obj) == sorted(["date", "ticker", "close", "ma7", "ma30", "rsi14", "daily_return", "volatility"])
        src = expected[r["id"]]
        assert obj["date"] == src["date"].isoformat() and obj["ticker"] == src["ticker"]
        for c in ["close", "ma7", "ma30", "rsi14", "daily_return", "volatility"]:
            assert (obj[c] is None) == (src[c] is None)
            if obj[c] is not None:
                assert abs(obj[c] - float(src[c])) < 1e-9


def test_init_warehouse_describes_both_tables_and_repeats_safely(spark, sf001):
    out = loads.init_warehouse(spark, sf001).collect()
    assert len(out) == 20
    ticker = [r for r in out if r["column_name"] == "ticker"]
    assert {r["data_type"] for r in ticker} == {"varchar(20)"}
    assert all(not r["nullable"] for r in out if r["column_name"] in ("id", "date", "ticker"))


def test_window_mode_starts_every_ticker_cold(spark, sf001):
    out = loads.daily_run_window_mode(spark, sf001)
    first = with_indicators(price_history(out.select("date", "ticker", "close")), columns=("ma7",))
    firsts = out.join(
        out.groupBy("ticker").agg(F.min("date").alias("date")), ["ticker", "date"]
    ).collect()
    assert firsts and first.count() == out.count()
    for r in firsts:
        assert r["ma7"] == r["close"] and r["ma30"] == r["close"]
        assert r["daily_return"] is None and r["volatility"] is None and r["rsi14"] is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_daily_runs_equal_one_run_over_their_batches(spark, request, which):
    out = loads.history_equivalence(spark, request.getfixturevalue(which)).collect()
    assert {r["table_name"] for r in out} == {"stored_prices", "stored_metrics"}
    for r in out:
        assert r["equal"] and r["mismatched_rows"] == 0 and r["incremental_rows"] == r["full_rows"]
