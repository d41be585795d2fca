"""Studies of daily returns: portfolios per universe, tickers that move alike, and volatility forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import forecasts
from barwise.operators import returns as R
from barwise.operators.indicators import indicators
from barwise.plans.history import INDICATORS_SQL
from barwise.session import materialize, scratch_root
from barwise.tables import SourceTables

FORECAST_FROM = dt.date(2024, 10, 1)


def _returns(t: SourceTables) -> DataFrame:
    return indicators(t.stored_prices).where("daily_return is not null").select("date", "ticker", "daily_return")


def universe_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each universe as an equally weighted portfolio, day by day, with its losses from the peak and each benchmark."""
    t = SourceTables(spark, data_dir)
    members = t.listings.where("universe is not null and not is_index")
    return R.group_performance(materialize(_returns(t)), members, t.listings.where("is_index"))


def renamed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker the five others that move most like it: a company held under two symbols shows up here."""
    t = SourceTables(spark, data_dir)
    return R.most_alike(_returns(t).join(t.listings.where("is_index"), "ticker", "left_anti"))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each ticker will move over its next 20 rows, for all rows from October 2024 on.

    The model learns from what was known before. It is saved, together with the errors of its forecasts.
    """
    path = f"{scratch_root(spark)}/volatility_forecasts"
    rows = materialize(forecasts.volatility_rows(indicators(SourceTables(spark, data_dir).stored_prices)))
    model = forecasts.fit_volatility(rows, FORECAST_FROM)
    if model:
        model.save(f"{path}/model")
        model = PipelineModel.load(f"{path}/model")
    found = forecasts.forecast_volatility(rows.where(F.col("date") >= F.lit(FORECAST_FROM)), model)
    forecasts.forecast_errors(found).write.parquet(f"{path}/errors")
    return found


_RETURNS = f"SELECT date, ticker, daily_return AS r FROM ({INDICATORS_SQL}) WHERE daily_return IS NOT NULL"

UNIVERSE_PERFORMANCE_SQL = f"""WITH r AS MATERIALIZED ({_RETURNS}),
p AS (SELECT universe, date, count(*) AS members, avg(r) AS portfolio_return
  FROM r JOIN listings USING (ticker) WHERE universe IS NOT NULL AND NOT is_index GROUP BY ALL),
l AS (SELECT *, product(1 + portfolio_return) OVER (PARTITION BY universe ORDER BY date) AS level,
  min(date) OVER (PARTITION BY universe) AS first FROM p),
b AS (SELECT l.universe, l.date, i.ticker AS benchmark, product(1 + r.r) AS benchmark_level
  FROM l CROSS JOIN (SELECT ticker FROM listings WHERE is_index) i
  LEFT JOIN r ON r.ticker = i.ticker AND r.date BETWEEN l.first AND l.date GROUP BY ALL)
SELECT universe, benchmark, date, members, portfolio_return, level,
  level / greatest(1, max(level) OVER (PARTITION BY universe, benchmark ORDER BY date)) - 1 AS drawdown,
  coalesce(benchmark_level, 1) AS benchmark_level
FROM l JOIN b USING (universe, date)"""

RENAMED_TICKERS_SQL = f"""WITH r AS MATERIALIZED (SELECT * FROM ({_RETURNS}) WHERE ticker NOT IN (SELECT ticker FROM listings WHERE is_index)),
p AS (SELECT a.ticker, b.ticker AS other, round(corr(a.r, b.r), 8) AS correlation, count(*) AS shared_dates
  FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, other) AS rank, other, correlation, shared_dates
FROM p QUALIFY rank <= 5"""

#: Baseline and outcome of each forecast; the forecast itself has no fixed value.
VOLATILITY_OUTCOMES_SQL = f"""SELECT date, ticker, volatility AS baseline,
  CASE WHEN lead(date, 20) OVER w IS NOT NULL THEN stddev_samp(daily_return) OVER (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) END AS actual
FROM ({INDICATORS_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY date >= DATE '{FORECAST_FROM}' AND volatility IS NOT NULL"""
