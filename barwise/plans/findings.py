"""Checks of the price history as it stands after all runs: differences, lasting jumps, odd bars and usual ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.storage import rounded_4
from barwise.operators import outliers
from barwise.operators.deliveries import latest_delivery
from barwise.operators.differences import table_differences
from barwise.operators.indicators import MART_COLUMNS, indicators
from barwise.operators.merge import BAR_VALUES, KEY
from barwise.plans.history import INDICATORS_SQL, indicators_sql
from barwise.plans.landing import LATEST_DELIVERY_SQL
from barwise.plans.loads import RESTATE_HISTORY_SQL, restate_history
from barwise.session import materialize, scratch_root
from barwise.sources.landed import current_bars
from barwise.tables import SourceTables

#: Returns up to this day are summarised first; later months extend their summaries.
SUMMARISED_UPTO = dt.date(2023, 12, 31)


def warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months and tickers in which prices or metrics differ between the stored tables and a replay of all runs."""
    t = SourceTables(spark, data_dir)
    replayed = restate_history(spark, data_dir)
    values = MART_COLUMNS[2:]

    def rounded(rows: DataFrame) -> DataFrame:
        return rows.select(*KEY, *[rounded_4(F.col(c).cast("double")).alias(c) for c in values])

    prices = table_differences(t.stored_prices, replayed, BAR_VALUES)
    metrics = table_differences(materialize(rounded(t.stored_metrics)), materialize(rounded(indicators(replayed))), values)
    return prices.select(F.lit("prices").alias("table_name"), "*").unionByName(metrics.select(F.lit("metrics").alias("table_name"), "*"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting jumps in a ticker's price, such as splits or changes of unit, that its history wasn't adjusted for."""
    return outliers.level_shifts(restate_history(spark, data_dir))


def rolling_median_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered bars whose close or volume stands far off the ticker's neighbouring days."""
    t = SourceTables(spark, data_dir)
    return outliers.rolling_median_outliers(latest_delivery(current_bars(t.landed_files, t.vendor_rows)))


def quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual range of each ticker's daily returns by month, from summaries that later months extend."""
    returns = materialize(indicators(SourceTables(spark, data_dir).stored_prices).where("daily_return is not null").select(*KEY, "daily_return"))
    recent = F.col("date") > F.lit(SUMMARISED_UPTO)
    path = f"{scratch_root(spark)}/return_summaries"
    outliers.extended_summaries(returns.where(~recent)).write.parquet(f"{path}/earlier")
    earlier = spark.read.parquet(f"{path}/earlier")
    outliers.extended_summaries(returns.where(recent), earlier).write.parquet(f"{path}/recent")
    return outliers.quantile_bands(earlier.unionByName(spark.read.parquet(f"{path}/recent")))


def _round_sql(column: str) -> str:
    return f"CAST(CAST({column} AS DECIMAL(38,10)) AS DECIMAL(38,4)) AS {column}"


def _difference_sql(name: str, first: str, second: str, values: list[str]) -> str:
    changed = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in values)
    return f"""SELECT '{name}' AS table_name, date_trunc('month', date)::DATE AS month, ticker,
  count(*) FILTER (b.here IS NULL) AS only_first, count(*) FILTER (a.here IS NULL) AS only_second,
  count(*) FILTER (a.here AND b.here AND ({changed})) AS changed
FROM (SELECT *, true AS here FROM ({first})) a FULL JOIN (SELECT *, true AS here FROM ({second})) b USING (date, ticker)
GROUP BY ALL HAVING only_first + only_second + changed > 0"""


_REPLAYED = f"SELECT date, ticker, close::DOUBLE AS close FROM ({RESTATE_HISTORY_SQL}) WHERE close IS NOT NULL"
_METRICS = f"SELECT date, ticker, {', '.join(map(_round_sql, MART_COLUMNS[2:]))}"
WAREHOUSE_DIFF_SQL = f"""{_difference_sql("prices", "FROM stored_prices", RESTATE_HISTORY_SQL, BAR_VALUES)}
UNION ALL {_difference_sql("metrics", f"{_METRICS} FROM stored_metrics", f"{_METRICS} FROM ({indicators_sql(_REPLAYED)})", MART_COLUMNS[2:])}"""

LEVEL_SHIFTS_SQL = f"""SELECT ticker, date, old_close, new_close, new_close::DOUBLE / old_close::DOUBLE AS factor
FROM (SELECT ticker, date, close AS new_close, lag(close) OVER w AS old_close,
    list(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS before, list(close) OVER (w ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS after
  FROM ({RESTATE_HISTORY_SQL}) WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date))
WHERE len(before) = 10 AND len(after) = 10 AND (
  (new_close >= 2 * old_close AND len(list_filter(before, lambda x: x * x < old_close * new_close)) = 10 AND len(list_filter(after, lambda x: x * x > old_close * new_close)) = 10)
  OR (2 * new_close <= old_close AND len(list_filter(before, lambda x: x * x > old_close * new_close)) = 10 AND len(list_filter(after, lambda x: x * x < old_close * new_close)) = 10))"""

ROLLING_MEDIAN_OUTLIERS_SQL = f"""WITH measured AS (
  SELECT date, ticker, 'close' AS measure, close AS value FROM ({LATEST_DELIVERY_SQL}) WHERE close IS NOT NULL
  UNION ALL SELECT date, ticker, 'volume', volume FROM ({LATEST_DELIVERY_SQL}) WHERE volume IS NOT NULL),
framed AS (SELECT *, list(value) OVER (PARTITION BY ticker, measure ORDER BY date ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING) AS near FROM measured),
centred AS (SELECT *, list_median(near) AS median FROM framed),
spreads AS (SELECT *, list_median(list_transform(near, lambda x: abs(x - median))) AS spread FROM centred)
SELECT date, ticker, measure, value, median, spread FROM spreads WHERE abs(value - median) > 3 * 1.4826 * spread"""
