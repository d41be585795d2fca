"""Interrupted partition rewrites lose nothing and never undo a later write."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from barwise.sources import commits
from barwise.sources.warehouse import MONTH, PRICES, Warehouse, seeded_warehouse
from barwise.tables import SourceTables

RUN = dt.datetime(2027, 1, 1)


@pytest.fixture
def seeded(spark, sf001):
    t = SourceTables(spark, sf001)
    root = tempfile.mkdtemp(prefix="barwise-crash-")
    row = t.stored_prices.where("close is not null").orderBy("date", "ticker").limit(1)
    return seeded_warehouse(spark, f"{root}/wh", t.stored_prices, t.stored_metrics), row.first()


def closing(spark, row, close: int):
    schema = PRICES.schema
    return spark.createDataFrame([row], schema).withColumn("close", F.lit(close).cast("decimal(12,4)"))


def close_of(wh, row) -> float:
    found = wh.read(PRICES.name).where((F.col("date") == F.lit(row["date"])) & (F.col("ticker") == row["ticker"]))
    return float(found.first()["close"])


def crashing_upsert(wh, batch, month, monkeypatch):
    def crash(spark, staged, path, partition):
        # Spark has deleted the month's old files and is stopped before it moves the new ones in.
        shutil.rmtree(os.path.join(path, f"{MONTH}={month}"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(commits, "_take_over", crash)
        with pytest.raises(KeyboardInterrupt):
            wh.upsert(PRICES.name, batch, RUN)


def test_readers_find_the_rows_of_an_interrupted_write(spark, seeded, monkeypatch):
    wh, row = seeded
    before = wh.read(PRICES.name).count()
    crashing_upsert(wh, closing(spark, row, 1), row["date"].strftime("%Y-%m"), monkeypatch)
    reader = Warehouse(spark, wh.root)
    assert reader.read(PRICES.name).count() == before and close_of(reader, row) == 1
    assert len(commits.open_writes(spark, wh.path(PRICES.name))) == 1  # reading finishes no write
    assert commits.finish_writes(spark, wh.path(PRICES.name), MONTH) == 1
    assert commits.finish_writes(spark, wh.path(PRICES.name), MONTH) == 0
    assert reader.read(PRICES.name).count() == before and close_of(reader, row) == 1


def test_an_interrupted_write_never_undoes_a_later_one(spark, seeded, monkeypatch):
    wh, row = seeded
    before = wh.read(PRICES.name).count()
    crashing_upsert(wh, closing(spark, row, 1), row["date"].strftime("%Y-%m"), monkeypatch)
    wh.upsert(PRICES.name, closing(spark, row, 2), RUN)
    assert close_of(wh, row) == 2
    reopened = Warehouse(spark, wh.root)
    commits.finish_writes(spark, wh.path(PRICES.name), MONTH)
    assert close_of(reopened, row) == 2 and reopened.read(PRICES.name).count() == before


def test_a_finished_write_leaves_no_copy(spark, seeded):
    wh, row = seeded
    wh.upsert(PRICES.name, closing(spark, row, 3), RUN)
    assert [n for n in os.listdir(f"{wh.path(PRICES.name)}_writes") if not n.startswith(".")] == []


def test_an_unfinished_copy_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="barwise-crash-")
    os.makedirs(f"{root}/t_writes/0001")
    assert commits.finish_writes(spark, f"{root}/t", MONTH) == 0


def test_a_new_id_that_another_month_holds_is_refused(spark, seeded):
    wh, row = seeded
    from barwise.functions.storage import key_id

    fresh = spark.createDataFrame([row], PRICES.schema).withColumn("date", F.lit(dt.date(2031, 5, 5)))
    taken = fresh.select(key_id(F.col("date"), F.col("ticker")).alias("id")).first()["id"]
    # A made-up row of another month that already holds the id which the new key would get.
    holder = spark.createDataFrame([row], PRICES.schema).withColumns({"date": F.lit(dt.date(2030, 1, 2)), "id": F.lit(taken)})
    other = seeded_warehouse(spark, f"{wh.root}-2", holder, wh.read("stored_metrics"))
    with pytest.raises(ValueError, match="already in use"):
        other.upsert(PRICES.name, fresh, RUN)
    assert other.read(PRICES.name).count() == 1
