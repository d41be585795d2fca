"""Trading days without bars, as date ranges to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def backfill_ranges(bars: DataFrame, listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per universe, each unbroken run of due days on which some ticker has no close: ``range_start``, ``range_end``
    (excluded) and ``missing_bars``.

    A ticker is due on open days of its exchange while it is listed, between the first and last bar of its universe.
    The calendar has a row per exchange and day, whatever the data's size, so it is broadcast.
    """
    members = listings.where("universe is not null").select("universe", "ticker", "exchange_code", "listed_on", "delisted_on")
    held = bars.where("close is not null").select("ticker", "date").distinct()
    span = held.join(members, "ticker").groupBy("universe").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    open_days = calendar.where("is_open").select("exchange_code", F.col("cal_date").alias("date")).distinct()
    due = (
        members.join(span, "universe")
        .join(F.broadcast(open_days), "exchange_code")
        .where(F.col("date").between(F.greatest("first", "listed_on"), F.least("last", "delisted_on")))
        .select("universe", "ticker", "date")
    )
    lacking = F.count(F.when(F.col("_held").isNull(), 1)).alias("missing")
    days = due.join(held.withColumn("_held", F.lit(True)), ["ticker", "date"], "left").groupBy("universe", "date").agg(lacking)
    complete_so_far = F.count(F.when(F.col("missing") == 0, 1)).over(Window.partitionBy("universe").orderBy("date"))
    return (
        days.withColumn("_run", complete_so_far)
        .where("missing > 0")
        .groupBy("universe", "_run")
        .agg(
            F.min("date").alias("range_start"),
            F.date_add(F.max("date"), 1).alias("range_end"),
            F.sum("missing").alias("missing_bars"),
        )
        .drop("_run")
    )
