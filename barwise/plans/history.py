"""Indicator jobs over the stored price history.

The history of a ticker is its stored rows with a close, in date order;
frames count rows, not days. Every job shares the single window pass of
``barwise.operators.indicators``: one shuffle on ticker, one sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import indicators as I
from barwise.operators.merge import quantize_mart
from barwise.operators.warmup import warmup_indicators as _warmup
from barwise.tables import SourceTables

WARMUP_FROM = dt.date(2024, 10, 1)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.price_history(SourceTables(spark, data_dir).stored_prices)


def ma7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of close per ticker."""
    return I.with_indicators(_history(spark, data_dir), columns=("ma7",)).select("date", "ticker", "close", "ma7")


def ma30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-row moving average of close per ticker."""
    return I.with_indicators(_history(spark, data_dir), columns=("ma30",)).select("date", "ticker", "close", "ma30")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional change of close from the previous row."""
    out = I.with_indicators(_history(spark, data_dir), columns=("daily_return",))
    return out.select("date", "ticker", "close", "daily_return")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 30-row sample standard deviation of daily returns."""
    out = I.with_indicators(_history(spark, data_dir), columns=("volatility",))
    return out.select("date", "ticker", "close", "volatility")


def _rsi(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    out = I.with_indicators(_history(spark, data_dir), rsi_method=method, columns=("rsi14",))
    return out.select("date", "ticker", "close", "rsi14")


def rsi14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-period RSI with Wilder's smoothing."""
    return _rsi(spark, data_dir, "wilder")


def rsi14_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-period RSI with normalised exponential weights."""
    return _rsi(spark, data_dir, "adjusted")


def rsi14_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-period RSI seeded with the first change."""
    return _rsi(spark, data_dir, "recursive")


def rsi_variant_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three RSI variants side by side per ticker and day, with their largest gap.

    Library versions disagree on RSI seeding; comparing the variants on the
    stored history shows where the choice matters (short histories) and which
    variant an existing metric table follows.
    """
    variants = {"rsi_wilder": "wilder", "rsi_adjusted": "adjusted", "rsi_recursive": "recursive"}
    out = I.with_indicators(_history(spark, data_dir), columns=(), extra_rsi=variants)
    cols = [F.col(c) for c in variants]
    all_set = cols[0].isNotNull() & cols[1].isNotNull() & cols[2].isNotNull()
    spread = F.when(all_set, F.greatest(*cols) - F.least(*cols))
    return out.select("date", "ticker", "close", *variants, spread.alias("max_spread"))


def rsi_min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: priced rows and whether an RSI can be computed."""
    return I.rsi_min_history(SourceTables(spark, data_dir).stored_prices)


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five indicators per ticker and day."""
    return I.indicators(SourceTables(spark, data_dir).stored_prices)


def project_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight metric columns in their fixed order."""
    return I.project_mart(I.indicators(SourceTables(spark, data_dir).stored_prices))


def quantize_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows rounded and typed as the metric table stores them; fails on overflow."""
    return quantize_mart(I.indicators(SourceTables(spark, data_dir).stored_prices))


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars with their position in (ticker, date) order."""
    return I.sort_bars(SourceTables(spark, data_dir).stored_prices)


def warmup_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators from a start date on, computed with a bounded warm-up of earlier rows."""
    return _warmup(SourceTables(spark, data_dir).stored_prices, WARMUP_FROM)


# --- reference SQL -------------------------------------------------------------------------

_HISTORY = """SELECT date, ticker, close::DOUBLE AS close FROM stored_prices WHERE close IS NOT NULL"""

def _numbered(history: str) -> str:
    return f"""SELECT *, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY ticker) AS n,
  close - lag(close) OVER w AS d,
  avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
  avg(close) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
  CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS daily_return
FROM ({history}) WINDOW w AS (PARTITION BY ticker ORDER BY date)"""


def _rsi_sql(weight: str, first: int, history: str = _HISTORY) -> str:
    return f"""SELECT date, ticker, close, ma7, ma30, daily_return,
  stddev_samp(daily_return) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility,
  CASE WHEN i >= {first} AND n >= 14 AND a > 0 THEN 100 * g / a END AS rsi14
FROM (SELECT *, sum(greatest(d, 0) * ({weight})) OVER (w ROWS UNBOUNDED PRECEDING) AS g,
        sum(abs(d) * ({weight})) OVER (w ROWS UNBOUNDED PRECEDING) AS a
      FROM ({_numbered(history)}) WINDOW w AS (PARTITION BY ticker ORDER BY date))
WINDOW w AS (PARTITION BY ticker ORDER BY date)"""


WILDER_WEIGHT = "pow(14.0 / 13.0, greatest(i, 14))"


def indicators_sql(history: str = _HISTORY) -> str:
    """Indicator SQL over a history given as SQL with columns date, ticker, close (DOUBLE, non-NULL)."""
    return f"""SELECT date, ticker, close, ma7, ma30, rsi14, daily_return, volatility
FROM ({_rsi_sql(WILDER_WEIGHT, 14, history)})"""


INDICATORS_SQL = indicators_sql()
_ADJUSTED = _rsi_sql("pow(14.0 / 13.0, i)", 14)
_RECURSIVE = _rsi_sql("CASE WHEN i = 1 THEN 14.0 ELSE 1.0 END * pow(14.0 / 13.0, i)", 1)

MA7_SQL = f"SELECT date, ticker, close, ma7 FROM ({INDICATORS_SQL})"
MA30_SQL = f"SELECT date, ticker, close, ma30 FROM ({INDICATORS_SQL})"
DAILY_RETURN_SQL = f"SELECT date, ticker, close, daily_return FROM ({INDICATORS_SQL})"
VOLATILITY_SQL = f"SELECT date, ticker, close, volatility FROM ({INDICATORS_SQL})"
RSI14_SQL = f"SELECT date, ticker, close, rsi14 FROM ({INDICATORS_SQL})"
RSI14_ADJUSTED_SQL = f"SELECT date, ticker, close, rsi14 FROM ({_ADJUSTED})"
RSI14_RECURSIVE_SQL = f"SELECT date, ticker, close, rsi14 FROM ({_RECURSIVE})"
PROJECT_MART_SQL = INDICATORS_SQL

RSI_VARIANT_SPREAD_SQL = f"""SELECT w.date, w.ticker, w.close, w.rsi14 AS rsi_wilder, a.rsi14 AS rsi_adjusted, r.rsi14 AS rsi_recursive,
  CASE WHEN w.rsi14 IS NOT NULL AND a.rsi14 IS NOT NULL AND r.rsi14 IS NOT NULL
    THEN greatest(w.rsi14, a.rsi14, r.rsi14) - least(w.rsi14, a.rsi14, r.rsi14) END AS max_spread
FROM ({INDICATORS_SQL}) w JOIN ({_ADJUSTED}) a USING (date, ticker) JOIN ({_RECURSIVE}) r USING (date, ticker)"""

RSI_MIN_HISTORY_SQL = """SELECT ticker, count(*)::BIGINT AS rows, count(*) >= 14 AS rsi_allowed
FROM stored_prices WHERE close IS NOT NULL GROUP BY ticker"""

QUANTIZE_STORAGE_SQL = f"""SELECT date, ticker,
  CAST(CAST(close AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS close, CAST(CAST(ma7 AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS ma7,
  CAST(CAST(ma30 AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS ma30, CAST(CAST(rsi14 AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS rsi14,
  CAST(CAST(daily_return AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS daily_return,
  CAST(CAST(volatility AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS volatility
FROM ({INDICATORS_SQL})"""

SORT_BARS_SQL = """SELECT date, ticker, close::DOUBLE AS close, row_number() OVER (ORDER BY ticker, date)::BIGINT AS seq
FROM stored_prices"""
