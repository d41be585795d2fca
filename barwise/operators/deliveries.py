"""Which delivery of a bar counts, and how deliveries relate to each other.

The same (date, ticker) arrives many times: every daily run resends its
61-day lookback, attempts are retried and backfills overlap. The current bar
is the one from the latest delivery. Picking it is a ``max`` over a struct
whose leading fields are the ordering keys, which Spark aggregates partially
on the map side, so a ticker that holds a large share of all lines is reduced
before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.storage import rounded_4, rounded_whole
from barwise.session import materialize

KEY = ["date", "ticker"]
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]


def latest_delivery(bars: DataFrame) -> DataFrame:
    """Per dated (date, ticker): the bar of the latest delivery (then larger file_id, line_no)."""
    dated = bars.where(F.col("date").isNotNull())
    pick = F.max(F.struct("delivered_at", "file_id", "line_no", *BAR_VALUES)).alias("_best")
    agg = dated.groupBy("date", "ticker").agg(pick, F.count(F.lit(1)).alias("deliveries"))
    return agg.select(
        "date", "ticker", *[F.col(f"_best.{c}").alias(c) for c in BAR_VALUES],
        F.col("_best.file_id").alias("file_id"), F.col("_best.delivered_at").alias("delivered_at"),
        F.col("_best.line_no").alias("line_no"), "deliveries",
    )


#: From this size on a double has no digits after the fourth decimal place, so rounding changes nothing.
_WHOLE = 1e15


def _comparable(name: str) -> Column:
    value = F.col(name)
    if name == "volume":
        return rounded_whole(value).alias(name)
    return F.when(F.abs(value) >= _WHOLE, value).otherwise(rounded_4(value).cast("double")).alias(name)


def bar_versions(bars: DataFrame) -> DataFrame:
    """Every version of each dated bar with the span of delivery times in which it was current.

    Values are rounded as the raw table stores them. A delivery that repeats the values before it starts no version.
    """
    rounded = bars.where("date is not null").select("date", "ticker", "delivered_at", "file_id", "line_no", *map(_comparable, BAR_VALUES))
    rounded = rounded.repartition("date", "ticker")  # serves the grouping and the windows, so bars move once
    last = F.max(F.struct("file_id", "line_no", *BAR_VALUES)).alias("_b")
    values = F.struct(*[f"_b.{c}" for c in BAR_VALUES]).alias("_v")
    deliveries = rounded.groupBy("date", "ticker", "delivered_at").agg(last).select("date", "ticker", "delivered_at", values)
    in_order = Window.partitionBy("date", "ticker").orderBy("delivered_at")
    before = F.lag("_v").over(in_order)
    starts = deliveries.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_v"))).where("_new")
    return starts.select(
        "date", "ticker", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_order).alias("valid_to"), "_v.*"
    )


def bars_known_at(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the bar version of each requested ticker and date that was current at ``known_at``.

    ``requests`` has ``run_id``, ``known_at``, ``tickers``, ``range_start`` and ``range_end`` (excluded). A request is
    repeated for each month of its range between the first and the last version, and then for each of the ticker's
    dates in that month. There it takes the last version before it in order of time, so that requests are never
    paired with the versions of a bar. ``versions`` is read several times, so pass it materialised.
    """
    first, last = versions.agg(F.trunc(F.min("date"), "month"), F.trunc(F.max("date"), "month")).first()
    wanted = requests.select(
        "run_id", "known_at", "range_start", "range_end", F.explode(F.array_distinct("tickers")).alias("ticker"),
        F.greatest(F.trunc("range_start", "month"), F.lit(first).cast("date")).alias("first"),
        F.least(F.trunc(F.date_sub("range_end", 1), "month"), F.lit(last).cast("date")).alias("last"),
    ).where("first <= last")
    monthly = wanted.withColumn("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month")))).drop("first", "last")
    dates = versions.select(*KEY, F.trunc("date", "month").alias("month")).distinct()
    inside = (F.col("date") >= F.col("range_start")) & (F.col("date") < F.col("range_end"))
    asked = monthly.join(dates, ["ticker", "month"]).where(inside)
    version = F.struct(*BAR_VALUES, "valid_from").alias("_v")
    events = versions.where("valid_from is not null").select(*KEY, F.col("valid_from").alias("_at"), F.lit(False).alias("_asks"), version)
    events = events.unionByName(asked.select(*KEY, F.col("known_at").alias("_at"), F.lit(True).alias("_asks"), "run_id"), allowMissingColumns=True)
    # At the same moment the version comes first: it was known by then.
    so_far = Window.partitionBy(*KEY).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("_v", F.last("_v", ignorenulls=True).over(so_far)).where("_asks and _v is not null")
    return known.select("run_id", *KEY, "_v.*")


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Days whose close changed between deliveries, with the first and last delivered close."""
    valued = bars.where(F.col("date").isNotNull() & F.col("close").isNotNull())
    per_close = valued.groupBy("date", "ticker", "close").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("delivered_at", "file_id", "line_no")).alias("_first"),
        F.max(F.struct("delivered_at", "file_id", "line_no")).alias("_last"),
    )
    per_key = per_close.groupBy("date", "ticker").agg(
        F.count(F.lit(1)).alias("distinct_closes"),
        F.min(F.struct(F.col("_first"), F.col("close"))).alias("_f"),
        F.max(F.struct(F.col("_last"), F.col("close"))).alias("_l"),
        F.sum("n").alias("deliveries"),
    )
    return per_key.where(F.col("distinct_closes") > 1).select(
        "date", "ticker",
        F.col("distinct_closes").cast("long").alias("distinct_closes"),
        F.col("_f.close").alias("first_close"),
        F.col("_l.close").alias("last_close"),
        F.col("deliveries").cast("long").alias("deliveries"),
    )


def duplicate_landings(vendor_rows: DataFrame) -> DataFrame:
    """Vendor lines that landed more than once as identical rows, with their copy count."""
    # Equal lines have equal hashes. Only lines whose hash repeats are moved and compared as a whole.
    hashed = vendor_rows.withColumn("_hash", F.xxhash64("file_id", "ticker", "line_no", "cells"))
    repeated = materialize(hashed.select("_hash").repartition("_hash").groupBy("_hash").count().where("count > 1").select("_hash"))
    candidates = hashed.join(repeated, "_hash", "left_semi")
    groups = candidates.groupBy("file_id", "ticker", "line_no", "cells").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("file_id", "line_no", "cells", F.col("copies").cast("long"))


def late_deliveries(files: DataFrame, run_requests: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Files delivered more than ``threshold_seconds`` after their attempt started."""
    started = run_requests.where(F.col("started_at").isNotNull()).select("run_id", "started_at")
    joined = files.select("file_id", "run_id", "ticker", "delivered_at").join(started, "run_id")
    # The difference of two timestamps without a zone; no session time zone takes part.
    delay = F.col("delivered_at") - F.col("started_at")
    parts = (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))
    seconds = sum((F.extract(F.lit(part), delay) * size for part, size in parts), F.lit(0))
    return joined.where(seconds > threshold_seconds).select(
        "file_id", "run_id", "ticker", F.floor(seconds).cast("long").alias("delay_seconds")
    )


def approx_daily_coverage(files: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct tickers among each delivery day's 'ok' files (HyperLogLog++)."""
    ok = files.where(F.col("status") == "ok")
    return ok.groupBy(F.to_date("delivered_at").alias("day")).agg(
        F.approx_count_distinct("ticker", rsd=relative_error).cast("long").alias("tickers")
    )
