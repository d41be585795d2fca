"""Declared schemas of the input tables and a loader that never infers one.

The landed vendor data arrives as text cells, the warehouse tables carry
stored decimal types. Both are read with a fixed schema so that a file
with a drifting layout fails loudly instead of changing types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXCHANGES = T.StructType([
    T.StructField("exchange_code", T.StringType()),
    T.StructField("exchange_name", T.StringType()),
    T.StructField("ticker_suffix", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("price_tick", T.DoubleType()),
])

TRADING_CALENDAR = T.StructType([
    T.StructField("exchange_code", T.StringType()),
    T.StructField("cal_date", T.DateType()),
    T.StructField("session", T.StringType()),
    T.StructField("is_open", T.BooleanType()),
    T.StructField("note", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange_code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("universe", T.StringType()),
    T.StructField("is_index", T.BooleanType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("tickers", T.ArrayType(T.StringType())),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("queued_at", T.TimestampNTZType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("failure", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_text", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
])

VENDOR_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

STORED_PRICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DecimalType(12, 4)),
    T.StructField("high", T.DecimalType(12, 4)),
    T.StructField("low", T.DecimalType(12, 4)),
    T.StructField("close", T.DecimalType(12, 4)),
    T.StructField("adj_close", T.DecimalType(12, 4)),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

STORED_METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("close", T.DecimalType(12, 4)),
    T.StructField("ma7", T.DecimalType(12, 4)),
    T.StructField("ma30", T.DecimalType(12, 4)),
    T.StructField("rsi14", T.DecimalType(8, 4)),
    T.StructField("daily_return", T.DecimalType(8, 4)),
    T.StructField("volatility", T.DecimalType(8, 4)),
    T.StructField("processed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "exchanges": EXCHANGES,
    "trading_calendar": TRADING_CALENDAR,
    "listings": LISTINGS,
    "run_requests": RUN_REQUESTS,
    "landed_files": LANDED_FILES,
    "vendor_rows": VENDOR_ROWS,
    "stored_prices": STORED_PRICES,
    "stored_metrics": STORED_METRICS,
}


class SourceTables:
    """Reads the input tables of one data folder (``<data_dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
