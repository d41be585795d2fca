"""Properties without a fixed reference result: tolerances, estimates and plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from barwise.operators import deliveries as D
from barwise.operators.indicators import indicators
from barwise.plans import history, landing
from barwise.tables import SourceTables

VALUES = ["close", "ma7", "ma30", "daily_return", "volatility"]


def _keyed(df):
    return {(r["date"], r["ticker"]): r for r in df.collect()}


def test_warmup_matches_full_history_within_tolerance(spark, sf001, odd):
    for data_dir in (sf001, odd):
        prices = SourceTables(spark, data_dir).stored_prices
        full = _keyed(indicators(prices).where(F.col("date") >= F.lit(history.WARMUP_FROM)))
        warm = _keyed(history.warmup_indicators(spark, data_dir))
        assert set(full) == set(warm)
        for k, w in warm.items():
            f = full[k]
            for c in VALUES:
                assert (w[c] is None) == (f[c] is None)
                if w[c] is not None:
                    assert abs(w[c] - f[c]) <= 1e-9 * max(1.0, abs(f[c]))
            assert (w["rsi14"] is None) == (f["rsi14"] is None)
            if w["rsi14"] is not None:
                assert abs(w["rsi14"] - f["rsi14"]) <= 0.01


def test_approximate_coverage_is_close_to_exact(spark, sf001):
    files = SourceTables(spark, sf001).landed_files
    approx = {r["day"]: r["tickers"] for r in D.approx_daily_coverage(files).collect()}
    exact = {
        r["day"]: r["n"]
        for r in files.where("status = 'ok'").groupBy(F.to_date("delivered_at").alias("day"))
        .agg(F.count_distinct("ticker").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_indicators_plan_has_one_exchange_and_no_python(spark, sf001):
    plan = indicators(SourceTables(spark, sf001).stored_prices)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_the_columns_it_needs(spark, sf001):
    plan = landing.lookback_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,line_no:int,cells:array<string>>" in plan
    assert "ReadSchema: struct<file_id:bigint,ticker:string,status:string,headers:array<string>>" in plan
    assert "error_text" not in plan.split("ReadSchema")[-1]


def test_row_order_and_partitioning_do_not_change_indicators(spark, sf001):
    prices = SourceTables(spark, sf001).stored_prices
    a = sorted(map(tuple, indicators(prices).collect()))
    shuffled = prices.repartition(7).orderBy(F.rand(3))
    b = sorted(map(tuple, indicators(shuffled).collect()))
    assert a == b


def test_rsi_stays_between_0_and_100(spark, sf001):
    out = indicators(SourceTables(spark, sf001).stored_prices)
    assert out.where((F.col("rsi14") < 0) | (F.col("rsi14") > 100)).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from barwise.plans import loads
    from oracle import check

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check(loads.audit_stamp(spark, sf001), sf001, loads.AUDIT_STAMP_SQL)
        check(landing.late_deliveries(spark, sf001), sf001, landing.LATE_DELIVERIES_SQL)
        check(landing.scan_prices(spark, sf001), sf001, landing.SCAN_PRICES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
