"""Named catalog tables, backfill plans and salvaged bars."""

from __future__ import annotations

import pytest
from oracle import check
from pyspark.sql import functions as F

from barwise.plans import loads
from barwise.sources import published
from barwise.tables import SourceTables


@pytest.mark.parametrize("name", ["publish_warehouse", "plan_backfills", "salvage_failed_batches"])
def test_matches_reference_sql(spark, sf001, name):
    assert check(getattr(loads, name)(spark, sf001), sf001, getattr(loads, f"{name.upper()}_SQL"))


def test_a_broken_row_changes_neither_table(spark, sf001):
    t = SourceTables(spark, sf001)
    loads.publish_warehouse(spark, sf001)
    long_ticker = t.stored_metrics.withColumn("ticker", F.concat("ticker", F.lit("X" * 20)))
    with pytest.raises(ValueError):
        published.publish(t.stored_prices.limit(1), long_ticker)
    assert spark.table("raw.stored_prices").exceptAll(t.stored_prices).isEmpty()
    assert spark.table("raw.stored_prices").count() == t.stored_prices.count()
    assert spark.table("mart.stored_metrics").count() == t.stored_metrics.count()


def test_creating_the_tables_again_keeps_their_rows(spark, sf001):
    loads.publish_warehouse(spark, sf001)
    before = {name: spark.table(name).count() for name in ("raw.stored_prices", "mart.stored_metrics")}
    columns = loads.init_warehouse(spark, f"{sf001}/../sf0.001").collect()
    assert min(before.values()) > 0
    assert {name: spark.table(name).count() for name in before} == before
    assert spark.table("raw.stored_prices").exceptAll(SourceTables(spark, sf001).stored_prices).isEmpty()
    assert columns == loads.init_warehouse(spark, sf001).collect() and len(columns) == 20
