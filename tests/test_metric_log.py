"""The log of metric changes against a full recomputation after single delivery days."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from barwise.operators.deliveries import latest_delivery
from barwise.operators.indicators import indicators
from barwise.sources.landed import landed_bars
from barwise.streaming.metric_log import MetricLog
from barwise.tables import LANDED_FILES, STORED_PRICES, VENDOR_ROWS


def made_up_deliveries(spark):
    """Two tickers over nine delivery days: mostly new bars, a few revised, missing or removed ones."""
    noise, files, lines, stored = random.Random(2), [], [], []
    first = dt.date(2025, 1, 1)
    for k in range(60):
        stored.append((k, first + dt.timedelta(k), "AAA", None, None, None, 10 + noise.random(), None, None, None))
    for day in range(9):
        for ticker in ("AAA", "BBB"):
            number = len(files) + 1
            files.append((number, number, ticker, dt.datetime(2025, 3, 2 + day, 9), "ok", None, ["Date", "Close"]))
            dates = [first + dt.timedelta(60 + 2 * day + i) for i in range(2)]
            if day in (4, 7) and ticker == "AAA":
                dates.append(first + dt.timedelta(20 + day))
            for i, date in enumerate(dates):
                close = "" if i == 2 and day == 7 else f"{10 + noise.random():.6f}"
                lines.append((number, ticker, i + 1, [date.isoformat(), close]))
    # Decimal columns are filled from doubles.
    prices = spark.createDataFrame(stored, "id long, date date, ticker string, open double, high double, low double, close double, adj_close double, volume long, ingested_at timestamp_ntz")
    prices = prices.select(*[F.col(f.name).cast(f.dataType) for f in STORED_PRICES])
    return prices, spark.createDataFrame(files, LANDED_FILES), spark.createDataFrame(lines, VENDOR_ROWS)


def test_new_bars_need_no_old_history(spark):
    stored, files, lines = made_up_deliveries(spark)
    roots = [tempfile.mkdtemp(prefix="barwise-log-") for _ in range(2)]
    for root, later in zip(roots, (stored, stored.where("date >= '2025-03-01'"))):
        MetricLog(spark, root, stored).advance(files, lines, dt.date(2025, 3, 3))
        MetricLog(spark, root, later).advance(files, lines, dt.date(2025, 3, 5))  # nothing revised on these days
    whole, recent = (sorted(map(tuple, MetricLog(spark, root, stored).changes().collect()), key=str) for root in roots)
    assert whole and whole == recent


def test_a_stopped_start_leaves_no_trace(spark, monkeypatch):
    stored, files, lines = made_up_deliveries(spark)
    log = MetricLog(spark, tempfile.mkdtemp(prefix="barwise-log-"), stored)
    with monkeypatch.context() as patch:
        patch.setattr(MetricLog, "_complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log.advance(files, lines)
    assert log.starts() == [] and log.changes().count() == 0
    log.advance(files, lines)
    assert log.changes().count() > 0
