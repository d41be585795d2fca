"""The price and metric tables in the catalog, under names that analysts can query in SQL.

``raw.stored_prices`` and ``mart.stored_metrics`` are Parquet tables with declared columns. Spark enforces the length
of a ticker, but keeps no NOT NULL for tables of files. It therefore also stands in the column's comment, and every
publication checks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.quality import constraint_report, require_ok
from barwise.sources.warehouse import METRICS, PRICES, TableSpec

SCHEMAS = {PRICES.name: "raw", METRICS.name: "mart"}
_REQUIRED = "never null"


def catalog_name(spec: TableSpec) -> str:
    return f"{SCHEMAS[spec.name]}.{spec.name}"


def tables_root(spark: SparkSession) -> str:
    """Where the tables' files lie: the setting ``barwise.tables.dir``, else a folder of the SQL warehouse."""
    return spark.conf.get("barwise.tables.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/barwise"


def create_tables(spark: SparkSession) -> None:
    """Create the schemas and tables that are absent; existing ones keep their columns and rows."""
    root = tables_root(spark)
    for spec in (PRICES, METRICS):
        columns = ", ".join(
            f"`{name}` {sql_type}" + ("" if nullable else f" NOT NULL COMMENT '{_REQUIRED}'")
            for name, sql_type, nullable in spec.ddl
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMAS[spec.name]}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog_name(spec)} ({columns}) USING parquet LOCATION '{root}/{spec.name}'")


def describe_tables(spark: SparkSession) -> DataFrame:
    """One row per column of both tables as the catalog holds them: name, position, SQL type, nullability."""
    rows = [
        (spec.name, position, column["col_name"], column["data_type"], column["comment"] != _REQUIRED)
        for spec in (PRICES, METRICS)
        for position, column in enumerate(spark.sql(f"DESCRIBE TABLE {catalog_name(spec)}").collect(), start=1)
    ]
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def publish(prices: DataFrame, metrics: DataFrame) -> None:
    """Replace the rows of both tables. Every constraint is checked first, so a row that breaks one changes neither."""
    tables = ((PRICES, prices), (METRICS, metrics))
    for spec, rows in tables:
        require_ok(constraint_report(rows), f"constraints of {catalog_name(spec)}")
        if not rows.where("id is null").isEmpty():
            raise ValueError(f"a row of {catalog_name(spec)} has no id")
    for spec, rows in tables:
        rows.select(*[name for name, _, _ in spec.ddl]).write.insertInto(catalog_name(spec), overwrite=True)
