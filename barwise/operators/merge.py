"""Key-based merges: a batch replaces matching stored rows, the rest remain.

A merge is an anti join of the stored rows against the batch keys plus the
batch itself; both sides shuffle on (date, ticker), and the anti join turns
into a broadcast join when adaptive execution finds the batch small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.storage import MART_VALUE_COLUMNS, RAW_PRICE_COLUMNS, key_id, ntz_literal, quantize, quantize_volume

KEY = ["date", "ticker"]
BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
MART_VALUES = list(MART_VALUE_COLUMNS)


def merge_by_key(target: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``target`` whose key the batch lacks, plus every batch row, tagged by origin."""
    kept = target.join(batch.select(*KEY), KEY, "left_anti").select(*columns).withColumn("origin", F.lit("stored"))
    return kept.unionByName(batch.select(*columns).withColumn("origin", F.lit("batch")))


def upsert_rows(stored: DataFrame, batch: DataFrame, value_columns: list[str], stamp_column: str, run_ts) -> DataFrame:
    """The table after an upsert: batch keys take the batch values and the run stamp.

    A matched key keeps its stored id; a new key gets an id derived from the
    key alone. Stored rows without a batch key are returned unchanged.
    """
    stored_ids = stored.select(*KEY, F.col("id").alias("_stored_id"))
    stamped = (
        batch.select(*KEY, *value_columns)
        .join(stored_ids, KEY, "left")
        .withColumn("id", F.coalesce(F.col("_stored_id"), key_id(F.col("date"), F.col("ticker"))))
        .withColumn(stamp_column, ntz_literal(run_ts))
        .drop("_stored_id")
    )
    kept = stored.join(batch.select(*KEY), KEY, "left_anti")
    columns = ["id", *KEY, *value_columns, stamp_column]
    return kept.select(*columns).unionByName(stamped.select(*columns))


def quantize_raw(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Batch bars typed as the raw table stores them, after the columns ``keep``; raises on a value that does not fit."""
    prices = [quantize(F.col(c), p, c).alias(c) for c, p in RAW_PRICE_COLUMNS.items()]
    return batch.select(*KEY, *keep, *prices, quantize_volume(F.col("volume")).alias("volume"))


def quantize_mart(rows: DataFrame) -> DataFrame:
    """Indicator rows typed as the metric table stores them; raises on a value that does not fit."""
    values = [quantize(F.col(c), p, c).alias(c) for c, p in MART_VALUE_COLUMNS.items()]
    return rows.select(*KEY, *values)
