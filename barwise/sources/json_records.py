"""Bars and metric rows as JSON records, for handing rows between stages or systems.

Records are written one object per line (JSON Lines), which splits across
tasks; a single JSON array is read as well. The reader declares every field,
takes the date as text and decides per record whether it is ``yyyy-MM-dd``
or epoch milliseconds, so no type is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.parsing import finite_or_null
from barwise.functions.storage import MART_VALUE_COLUMNS

BAR_RECORD = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

_MS_PER_DAY = 86_400_000


def record_date(text):
    """A record's date: ``yyyy-MM-dd`` text, or epoch milliseconds of a UTC midnight."""
    as_ms = F.when(text.rlike(r"^-?[0-9]+$"), F.date_from_unix_date(F.floor(text.try_cast("long") / F.lit(_MS_PER_DAY)).cast("int")))
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), as_ms)


def read_bar_records(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Typed bars from JSON records; ``multi_line`` reads files that hold one JSON array."""
    raw = spark.read.schema(BAR_RECORD).option("multiLine", multi_line).option("mode", "FAILFAST").json(path)
    return raw.select(record_date(F.col("date")).alias("date"), *[c for c in BAR_RECORD.fieldNames() if c != "date"])


def metric_records(stored_metrics: DataFrame) -> DataFrame:
    """Per metric row: its id and one JSON object with every key, NULLs written as null.

    Decimal columns are written as the exact stored numbers; floating-point
    columns have NaN and infinities turned into null, which JSON cannot hold.
    """
    types = dict(stored_metrics.dtypes)
    values = [
        (finite_or_null(F.col(c)) if types[c] in ("double", "float") else F.col(c)).alias(c) for c in MART_VALUE_COLUMNS
    ]
    body = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("ticker").alias("ticker"), *values)
    return stored_metrics.select("id", F.to_json(body, {"ignoreNullFields": "false"}).alias("record"))


def write_records(records: DataFrame, path: str) -> None:
    """Write the record texts as JSON Lines files."""
    records.select("record").write.mode("errorifexists").text(path)
