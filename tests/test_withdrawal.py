"""Runs taken back out of the warehouse, and deletions of stored rows."""

from __future__ import annotations

import datetime as dt

from oracle import check

from barwise.operators.indicators import indicators
from barwise.operators.merge import BAR_VALUES, KEY
from barwise.plans import loads
from barwise.sources.warehouse import PRICES
from barwise.tables import SourceTables


def bars(wh):
    return wh.read(PRICES.name).select(*KEY, *BAR_VALUES)


def test_a_month_can_be_emptied_and_filled_again(spark, sf001):
    t = SourceTables(spark, sf001)
    wh = loads._warehouse(spark, t)
    month = t.stored_prices.where("date >= '2024-12-01'").select(*KEY, *BAR_VALUES)
    kept = t.stored_prices.where("date < '2024-12-01'")
    wh.upsert(PRICES.name, month.limit(0), loads.JOB_RUN_TS, month.select(*KEY))
    left = wh.read(PRICES.name)
    assert month.count() and left.count() == kept.count() and left.exceptAll(kept).isEmpty()
    wh.upsert(PRICES.name, month, loads.JOB_RUN_TS)
    assert bars(wh).count() == t.stored_prices.count() and month.exceptAll(bars(wh)).isEmpty()


def test_salvaged_bars_whose_metrics_cannot_be_stored(spark, odd):
    """Here a salvaged bar gives a return too large for the metric table; its bar is stored all the same."""
    assert check(loads.salvage_failed_batches(spark, odd), odd, loads.SALVAGE_FAILED_BATCHES_SQL)
