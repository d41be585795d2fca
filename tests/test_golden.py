"""Small series built here, with hand-checked expected values and deliberately awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators import quality as Q
from barwise.operators.indicators import with_indicators
from barwise.sources.landed import landed_bars
from barwise.tables import LANDED_FILES, VENDOR_ROWS
from reference_impl import rsi_recurrence

START = dt.date(2024, 1, 1)


def _series(spark, closes, ticker="AAA"):
    rows = [(START + dt.timedelta(days=i), ticker, float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "date date, ticker string, close double")


def _by_row(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def _r4(v):
    return None if v is None else round(v + 0.0, 4)


def test_warm_up_and_zero_close(spark):
    out = with_indicators(_series(spark, [100, 110, 99, 99, 0, 50, 55, 60]))
    assert [_r4(v) for v in _by_row(out, "ma7")] == [100, 105, 103, 102, 81.6, 76.3333, 73.2857, 67.5714]
    assert [_r4(v) for v in _by_row(out, "ma30")] == [100, 105, 103, 102, 81.6, 76.3333, 73.2857, 71.625]
    assert [_r4(v) for v in _by_row(out, "daily_return")] == [None, 0.1, -0.1, 0, -1, None, 0.1, 0.0909]
    assert [_r4(v) for v in _by_row(out, "volatility")] == [None, None, 0.1414, 0.1, 0.5066, 0.5066, 0.4658, 0.4311]
    assert _by_row(out, "rsi14") == [None] * 8


BASE = [100, 102, 101, 105, 107, 106, 104, 108, 110, 109, 111, 115, 113, 112, 116, 114]


@pytest.mark.parametrize(
    "closes,row,expected",
    [
        (BASE[:13], 13, {"wilder": None, "adjusted": None, "recursive": None}),
        (BASE[:14], 14, {"wilder": None, "adjusted": None, "recursive": 80.1977}),
        (BASE, 15, {"wilder": 75.0, "adjusted": 74.67, "recursive": 82.7419}),
        (BASE, 16, {"wilder": 70.2703, "adjusted": 67.7871, "recursive": 77.3881}),
        ([50] * 20, 20, {"wilder": None, "adjusted": None, "recursive": None}),
        (list(range(1, 21)), 20, {"wilder": 100.0, "adjusted": 100.0, "recursive": 100.0}),
        (list(range(20, 0, -1)), 20, {"wilder": 0.0, "adjusted": 0.0, "recursive": 0.0}),
    ],
)
def test_rsi_variants(spark, closes, row, expected):
    for method, want in expected.items():
        got = _by_row(with_indicators(_series(spark, closes), rsi_method=method, columns=("rsi14",)), "rsi14")[row - 1]
        assert _r4(got) == want, (method, got, want)


def test_rsi_survives_weights_that_would_overflow(spark):
    closes = [99_999_999 if i % 2 == 0 else 1 for i in range(9000)]
    for method in ("wilder", "adjusted", "recursive"):
        got = _by_row(with_indicators(_series(spark, closes), rsi_method=method, columns=("rsi14",)), "rsi14")
        assert _r4(got[-1]) == 48.1481


def test_rsi_across_many_segments_matches_the_recurrence(spark):
    # A made-up random walk long enough to cross several short segments.
    import random

    rng = random.Random(7)
    closes, c = [], 100.0
    for _ in range(3000):
        c = max(1.0, c + rng.choice([-2.0, -1.0, 0.0, 1.0, 2.5]))
        closes.append(c)
    for method in ("wilder", "adjusted", "recursive"):
        got = _by_row(with_indicators(_series(spark, closes), rsi_method=method, segment_rows=256, columns=("rsi14",)), "rsi14")
        ref = rsi_recurrence(closes, 14, method)
        assert all((a is None) == (b is None) for a, b in zip(ref, got))
        assert max(abs(a - b) for a, b in zip(ref, got) if a is not None) < 1e-9


def test_tickers_do_not_affect_each_other(spark):
    a = _series(spark, BASE, "AAA")
    b = _series(spark, list(range(1, 40)), "BBB")
    both = with_indicators(a.unionByName(b)).where("ticker = 'AAA'")
    alone = with_indicators(a)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, alone.collect()))


def _bars(spark, close, volume, ticker="AAA", n=3):
    rows = [(START + dt.timedelta(days=i), ticker, close[i], volume[i]) for i in range(n)]
    return spark.createDataFrame(rows, "date date, ticker string, close double, volume double").withColumn("run_id", F.lit(1))


def _gate(df):
    return Q.gate_report(Q.batch_stats(df, "run_id")).first()


def test_gate_order_and_counts(spark):
    ok = _bars(spark, [1.0, 0.0, 2.0], [None, 5.0, 0.0])
    assert _gate(ok)["passed"]
    two_null = _bars(spark, [None, None, 1.0], [1.0, 1.0, 1.0])
    r = _gate(two_null)
    assert (r["failed_check"], r["failed_count"]) == ("null_close", 2)
    tripled = ok.where("close = 1.0").unionByName(ok.where("close = 1.0")).unionByName(ok.where("close = 1.0"))
    r = _gate(tripled)
    assert (r["failed_check"], r["failed_count"]) == ("duplicate_keys", 2)
    negative = _bars(spark, [-1.0, 1.0, 2.0], [1.0, 1.0, 1.0])
    assert _gate(negative)["failed_check"] == "negative_close"
    neg_volume = _bars(spark, [1.0, 1.0, 2.0], [1.0, -1.0, 1.0])
    r = _gate(neg_volume)
    assert (r["failed_check"], r["failed_count"]) == ("negative_volume", 1)
    first_wins = _bars(spark, [-1.0, 1.0, 2.0], [1.0, 1.0, 1.0]).withColumn(
        "ticker", F.when(F.col("close") == 2.0, F.lit(None)).otherwise(F.col("ticker"))
    )
    assert _gate(first_wins)["failed_check"] == "null_ticker"
    empty = ok.where("false")
    stats = Q.run_batches(spark.createDataFrame([(1,)], "run_id long"), empty)
    r = Q.gate_report(stats).first()
    assert (r["rows"], r["passed"], r["failed_check"]) == (0, False, "non_empty")


def test_scan_normalises_layouts(spark):
    ts = dt.datetime(2025, 1, 2, 1, 0)
    files = spark.createDataFrame(
        [
            (1, 10, "AAA", ts, "ok", None, [" Date ", " Adj Close ", "('Close', 'AAA')", "Dividends"]),
            (2, 10, "BBB", ts, "ok", None, ["Date", "Close", "Open"]),
            (3, 10, "CCC", ts, "empty", None, ["Date", "Close"]),
        ],
        LANDED_FILES,
    )
    rows = spark.createDataFrame(
        [
            (1, "AAA", 1, ["2025-03-04 00:00:00+07:00", None, "12.5", "0.1"]),
            (2, "bbb", 1, ["2025-02-30", "1,000", "n/a"]),
            (2, "bbb", 2, ["2025-03-05T00:00:00", " 36900.0 ", "inf"]),
            (3, "CCC", 1, ["2025-03-04", "1"]),
        ],
        VENDOR_ROWS,
    )
    out = {(r["file_id"], r["line_no"]): r for r in landed_bars(files, rows).collect()}
    assert set(out) == {(1, 1), (2, 1), (2, 2)}
    a = out[(1, 1)]
    assert a["date"] == dt.date(2025, 3, 4) and a["close"] == 12.5 and a["adj_close"] is None
    assert a["volume"] is None and a["open"] is None and not a["adj_from_close"]
    b1, b2 = out[(2, 1)], out[(2, 2)]
    assert b1["date"] is None and b1["close"] is None and b1["open"] is None and b1["ticker"] == "BBB"
    assert b2["date"] == dt.date(2025, 3, 5) and b2["close"] == 36900.0 and b2["adj_close"] == 36900.0
    assert b2["open"] is None and b2["adj_from_close"]


def test_cold_start_window_versus_stored_history(spark):
    closes = list(range(1, 101))
    full = {r["date"]: r for r in with_indicators(_series(spark, closes)).collect()}
    window = {r["date"]: r for r in with_indicators(_series(spark, closes).where(F.col("close") >= 40)).collect()}
    day40 = START + dt.timedelta(days=39)
    s, w = full[day40], window[day40]
    assert (_r4(s["ma7"]), _r4(s["ma30"]), _r4(s["daily_return"]), _r4(s["volatility"]), _r4(s["rsi14"])) == (
        37, 25.5, 0.0256, 0.0205, 100.0
    )
    assert (w["ma7"], w["ma30"], w["daily_return"], w["volatility"], w["rsi14"]) == (40, 40, None, None, None)
