"""Forecasts of how much a ticker will move, learned from its volatility over several horizons."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_ROWS = 20
#: Rows of the short and the long look back; the metric table's own volatility lies between them.
SHORT_ROWS, LONG_ROWS = 10, 120
FEATURES = ["_short", "volatility", "_long"]


def volatility_rows(metrics: DataFrame, horizon: int = HORIZON_ROWS) -> DataFrame:
    """Rows with a volatility, their features, and what came of them.

    ``actual`` is the standard deviation of the returns in the ticker's next ``horizon`` rows and ``_known`` the date
    of the last of these; both are NULL if fewer rows follow.
    """
    w = Window.partitionBy("ticker").orderBy("date")

    def deviation(first: int, last: int):
        return F.stddev_samp("daily_return").over(w.rowsBetween(first, last))

    known = F.lead("date", horizon).over(w)
    return metrics.select(
        "date", "ticker", "volatility", known.alias("_known"), F.when(known.isNotNull(), deviation(1, horizon)).alias("actual"),
        F.coalesce(deviation(1 - SHORT_ROWS, 0), "volatility").alias("_short"), deviation(1 - LONG_ROWS, 0).alias("_long"),
    ).where("volatility is not null")


def fit_volatility(rows: DataFrame, before: dt.date) -> PipelineModel | None:
    """A linear model of ``actual``, from rows whose outcome was known before that day; None if there are none."""
    known = rows.where((F.col("_known") < F.lit(before)) & F.col("actual").isNotNull())
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="actual", predictionCol="_predicted", solver="normal"),
    ]).fit(known)


def forecast_volatility(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Each row's forecast beside its present volatility, the ``baseline``, which is also the forecast without a model."""
    predicted = model.transform(rows) if model else rows.withColumn("_predicted", F.col("volatility"))
    forecast = F.greatest(F.lit(0.0), F.col("_predicted")).alias("forecast")
    return predicted.select("date", "ticker", forecast, F.col("volatility").alias("baseline"), "actual")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: how many forecasts have an outcome, and the mean squared errors of forecast and baseline on them."""
    def error(name: str):
        return F.avg(F.pow(F.col(name) - F.col("actual"), 2)).alias(f"{name}_error")

    return forecasts.where("actual is not null").agg(F.count("*").alias("rows"), error("forecast"), error("baseline"))
