"""The raw price and metric tables as month-partitioned Parquet folders.

Both tables are keyed on (date, ticker) and partitioned by ``month``
(``yyyy-MM`` of the date). An upsert touches only the months its batch
covers: it reads those partitions (static partition pruning on a short list
of month literals), merges the batch in, writes the merged months to a folder
of their own and replaces just those partitions with them. Months outside the batch are never read or
written, so the cost of a daily upsert follows the batch, not the table.

Parquet folders have no transactions. The merged months of a write that a
crash interrupts are read from its own folder, and the next upsert puts them
in place before it reads anything, so no stored row is lost and writes keep
their order. Each table is committed on its own, by one writer at a time; a
query that runs while its months are replaced may have to be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.storage import MART_VALUE_COLUMNS
from barwise.operators.merge import BAR_VALUES, KEY, upsert_rows
from barwise.operators.quality import constraint_report, require_ok
from barwise.sources.commits import commit, discard, finish_writes, open_writes, stage
from barwise.tables import STORED_METRICS, STORED_PRICES

MONTH = "month"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    values: list[str]
    stamp: str
    ddl: list[tuple[str, str, bool]]


# Declared columns of the two tables: name, SQL type, nullable.
PRICES_DDL = [
    ("id", "bigint", False),
    ("date", "date", False),
    ("ticker", "varchar(20)", False),
    ("open", "decimal(12,4)", True),
    ("high", "decimal(12,4)", True),
    ("low", "decimal(12,4)", True),
    ("close", "decimal(12,4)", True),
    ("adj_close", "decimal(12,4)", True),
    ("volume", "bigint", True),
    ("ingested_at", "timestamp_ntz", True),
]
METRICS_DDL = [
    ("id", "bigint", False),
    ("date", "date", False),
    ("ticker", "varchar(20)", False),
    ("close", "decimal(12,4)", True),
    ("ma7", "decimal(12,4)", True),
    ("ma30", "decimal(12,4)", True),
    ("rsi14", "decimal(8,4)", True),
    ("daily_return", "decimal(8,4)", True),
    ("volatility", "decimal(8,4)", True),
    ("processed_at", "timestamp_ntz", True),
]

PRICES = TableSpec("stored_prices", STORED_PRICES, BAR_VALUES, "ingested_at", PRICES_DDL)
METRICS = TableSpec("stored_metrics", STORED_METRICS, list(MART_VALUE_COLUMNS), "processed_at", METRICS_DDL)
TABLES = {PRICES.name: PRICES, METRICS.name: METRICS}


def _month(date_col: str = "date"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def _clustered(df: DataFrame) -> DataFrame:
    """Range-partition rows on (month, ticker, date) before a partitioned write.

    Each task then holds a contiguous key range and writes one file into one
    or two month folders, instead of every task writing a small file into
    every month it happens to hold. Ranges are sized by sampling, so a large
    month is split over several tasks rather than landing in one.
    """
    return df.repartitionByRange(MONTH, "ticker", "date")


def _without(merged: DataFrame, gone: DataFrame) -> DataFrame:
    """``merged`` without the keys ``gone``. Only rows replace a month, so each month of ``gone`` gets one without a key."""
    marks = gone.select(_month().alias(MONTH)).distinct()
    left = merged.join(gone.select(*KEY), KEY, "left_anti").select(*merged.columns)
    return left.unionByName(marks, allowMissingColumns=True)


class Warehouse:
    """The two warehouse tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _file_schema(self, spec: TableSpec) -> T.StructType:
        return T.StructType([*spec.schema.fields, T.StructField(MONTH, T.StringType())])

    def _rows(self, table: str) -> DataFrame:
        """The table's rows with their month; months of an open write come from its own folder.

        A row without a date only keeps a month's place after a deletion and is left out.
        """
        path, schema = self.path(table), self._file_schema(TABLES[table])
        rows = self.spark.read.schema(schema).option("basePath", path).parquet(path)
        for staged in open_writes(self.spark, path):
            newer = self.spark.read.schema(schema).parquet(staged)
            months = [r[0] for r in newer.select(MONTH).distinct().collect()]
            rows = rows.where(~F.col(MONTH).isin(months)).unionByName(newer)
        return rows.where(F.col("date").isNotNull())

    def read(self, table: str) -> DataFrame:
        """The table's rows (without the partition column)."""
        return self._rows(table).drop(MONTH)

    def read_months(self, table: str, months: list[str]) -> DataFrame:
        return self._rows(table).where(F.col(MONTH).isin(months)).drop(MONTH)

    def load(self, table: str, rows: DataFrame) -> None:
        """Create a table from rows that do not come from it (a first load or migration)."""
        spec = TABLES[table]
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        _clustered(typed.withColumn(MONTH, _month())).write.partitionBy(MONTH).parquet(self.path(table))

    def upsert(self, table: str, batch: DataFrame, run_ts, gone: DataFrame | None = None) -> None:
        """Upsert batch rows (key plus stored-typed values) into ``table`` and delete the keys ``gone``, in one write.

        ``batch`` and ``gone`` are read more than once, so pass them materialised. Batch keys take all batch values, a
        NULL included, and the run stamp; stored ids survive; other rows stay as they are. The two must not share
        keys. If both are empty, nothing changes.
        """
        spec, path = TABLES[table], self.path(table)
        finish_writes(self.spark, path, MONTH)
        batch = batch.select(*KEY, *spec.values)
        touched = F.collect_set(F.date_format(F.col("date"), "yyyy-MM")).alias("_months")
        checked = require_ok(constraint_report(batch, extra=[touched]), f"constraints of the {table} batch")
        months = {m for m in checked["_months"] if m is not None}
        if gone is not None:
            months |= {r[0] for r in gone.select(_month()).distinct().collect()}
        months = sorted(months)
        if not months:
            return
        merged = upsert_rows(self.read_months(table, months), batch, spec.values, spec.stamp, run_ts)
        columns = [f.name for f in spec.schema.fields]
        merged = merged.select(*columns, _month().alias(MONTH))
        if gone is not None:
            merged = _without(merged, gone)
        staged = stage(merged, path)
        if self._shared_new_ids(table, staged, months):
            discard(self.spark, staged)
            raise ValueError(f"{table}: a new key's id is already in use; refusing to write")
        commit(self.spark, staged, path, MONTH)

    def _shared_new_ids(self, table: str, staged: str, months: list[str]) -> bool:
        """Whether an id made from a key occurs twice in the table as it will stand after the staged write.

        Such ids are negative and serial ones positive, so the scan skips every file that holds serial ids only.
        """
        staged_ids = self.spark.read.schema(self._file_schema(TABLES[table])).parquet(staged).select("id")
        made = staged_ids.where(F.col("id") < 0)
        others = self._rows(table).where(~F.col(MONTH).isin(months) & (F.col("id") < 0)).select("id")
        taken = others.join(made, "id", "left_semi")
        twice = made.groupBy("id").count().where(F.col("count") > 1).select("id")
        return not taken.union(twice).isEmpty()


def seeded_warehouse(spark: SparkSession, root: str, stored_prices: DataFrame, stored_metrics: DataFrame) -> Warehouse:
    """A warehouse at ``root`` holding the given snapshots of both tables (each load creates its table)."""
    wh = Warehouse(spark, root)
    wh.load(PRICES.name, stored_prices)
    wh.load(METRICS.name, stored_metrics)
    return wh
