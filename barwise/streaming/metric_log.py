"""Metrics kept current from each delivery day's new and revised bars, as a log of changed rows.

A bar that follows a ticker's last one needs little of the past: the last 31 closes for the moving averages and the
volatility, and the average gain and loss for the RSI. This state is saved per ticker and delivery day, and the next
start continues from it. Only for a ticker whose earlier bars changed is the history read again.

Delivery days are applied in order within a ticker, and tickers are independent, so one start handles any number of
days with one grouping by ticker. Its rows count only once the start is listed as done; what a stopped start has
written is never read.
"""

from __future__ import annotations

import bisect
import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.storage import rounded_4, rounded_4_or_fail
from barwise.operators.indicators import MART_COLUMNS
from barwise.operators.merge import KEY
from barwise.session import materialize
from barwise.sources.landed import landed_bars, within_file_range

VALUES = MART_COLUMNS[2:]
RSI_ROWS = 14
TAIL = 31

_STATE = "last_date: date, rows: long, dates: array<date>, closes: array<double>, gain: double, loss: double"
_STEP = ", ".join(
    ["delivery_day date, date date, ticker string", *[f"{c} double" for c in VALUES], *[f"old_{c} double" for c in VALUES]]
) + f", removed boolean, state struct<{_STATE}>"


@dataclass
class Series:
    """The priced rows of one ticker in date order, or the end of them; ``before`` counts the rows left out."""

    dates: list[dt.date] = field(default_factory=list)
    closes: list[float] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)
    before: int = 0

    def smooth(self, start: int) -> None:
        """Average gains and losses from row ``start`` on: a mean over the first 14 changes, then Wilder's smoothing."""
        del self.gains[start:], self.losses[start:]
        for k in range(start, len(self.closes)):
            row = self.before + k
            if row == 0:
                gain = loss = 0.0
            else:
                change = self.closes[k] - self.closes[k - 1]
                keep = 1.0 if row <= RSI_ROWS else (RSI_ROWS - 1) / RSI_ROWS
                gain = keep * self.gains[k - 1] + max(change, 0.0) / RSI_ROWS
                loss = keep * self.losses[k - 1] + max(-change, 0.0) / RSI_ROWS
            self.gains.append(gain)
            self.losses.append(loss)

    def metrics(self, start: int) -> dict[dt.date, tuple]:
        """The six values of every row from ``start`` on, by date; NaN where a value is missing."""
        if start >= len(self.closes):
            return {}
        first = max(0, start - TAIL + 1)
        closes = np.array(self.closes[first:])
        returns = np.full(len(closes), np.nan)
        np.divide(closes[1:], closes[:-1], out=returns[1:], where=closes[:-1] != 0)
        returns -= 1
        gap = np.full(29, np.nan)
        near, moves = (
            np.lib.stride_tricks.sliding_window_view(np.concatenate((gap, x)), 30)[start - first :] for x in (closes, returns)
        )
        count = (~np.isnan(moves)).sum(1)
        mean = np.nansum(moves, 1) / np.maximum(count, 1)
        spread = np.sqrt(np.nansum((moves - mean[:, None]) ** 2, 1) / np.maximum(count - 1, 1))
        gain, loss = np.array(self.gains[start:]), np.array(self.losses[start:])
        rows = self.before + start + np.arange(len(gain))
        rsi = np.full(len(gain), np.nan)
        np.divide(100 * gain, gain + loss, out=rsi, where=(rows >= RSI_ROWS) & (gain + loss > 0))
        columns = (
            closes[start - first :], np.nanmean(near[:, -7:], 1), np.nanmean(near, 1), rsi, returns[start - first :],
            np.where(count > 1, spread, np.nan),
        )
        return dict(zip(self.dates[start:], zip(*(c.tolist() for c in columns))))

    def apply(self, bars: dict[dt.date, float | None]) -> tuple[dict, dict]:
        """Put in bars by date, a missing close removing its row; returns the metrics from there on, before and after."""
        start = bisect.bisect_left(self.dates, min(bars))
        before = self.metrics(start)
        later = dict(zip(self.dates[start:], self.closes[start:])) | bars
        later = sorted((date, close) for date, close in later.items() if close is not None)
        self.dates[start:], self.closes[start:] = [d for d, _ in later], [c for _, c in later]
        self.smooth(start)
        return before, self.metrics(start)

    def state(self) -> dict:
        return {
            "last_date": self.dates[-1] if self.dates else None, "rows": self.before + len(self.dates),
            "dates": self.dates[-TAIL:], "closes": self.closes[-TAIL:],
            "gain": self.gains[-1] if self.gains else None, "loss": self.losses[-1] if self.losses else None,
        }


def _series(seeds: list[dict]) -> Series:
    """From one saved state, or from all priced rows of the history."""
    if len(seeds) == 1 and seeds[0]["state"]:
        s = seeds[0]["state"]
        size = len(s["dates"])
        return Series(s["dates"], s["closes"], [s["gain"]] * size, [s["loss"]] * size, s["rows"] - size)
    rows = sorted((r["date"], r["close"]) for r in seeds)
    series = Series([d for d, _ in rows], [c for _, c in rows])
    series.smooth(0)
    return series


def _changes(day: dt.date, before: dict, after: dict) -> Iterable[dict]:
    none = (None,) * len(VALUES)
    for date in before.keys() | after.keys():
        old, new = ([None if v != v else v for v in x] if x else none for x in (before.get(date), after.get(date)))
        if old != new:
            yield {"delivery_day": day, "date": date, "removed": date not in after} | dict(zip(VALUES, new)) | {
                f"old_{c}": v for c, v in zip(VALUES, old)
            }


class MetricLog:
    """The log of metric changes under ``root``, on top of the metrics of ``stored_prices``."""

    def __init__(self, spark: SparkSession, root: str, stored_prices: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.stored = stored_prices.where("close is not null").select(*KEY, F.col("close").cast("double").alias("close"))

    def starts(self) -> list[tuple[str, dt.date]]:
        """Folder and last delivery day of every completed start, oldest first."""
        done = f"{self.root}/done"
        self.spark.createDataFrame([], "folder string, upto date").write.mode("ignore").parquet(done)
        rows = self.spark.read.schema("folder string, upto date").parquet(done).collect()
        return sorted(((r.folder, r.upto) for r in rows), key=lambda r: r[1])

    def _steps(self) -> DataFrame:
        folders = [f"{self.root}/{folder}" for folder, _ in self.starts()]
        return self.spark.read.schema(_STEP).parquet(*folders) if folders else self.spark.createDataFrame([], _STEP)

    def changes(self) -> DataFrame:
        """Every metric row that was new, gone or changed after a delivery day, rounded to four places."""
        pairs = [(rounded_4(F.col(c)).cast("double"), rounded_4(F.col(f"old_{c}")).cast("double")) for c in VALUES]
        differs = F.exists(F.array(*[~new.eqNullSafe(old) for new, old in pairs]), lambda x: x)
        rows = self._steps().where("date is not null").where(differs)
        return rows.select("delivery_day", *KEY, *[new.alias(c) for c, (new, _) in zip(VALUES, pairs)], "removed")

    def closes(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The priced bars as they stand, from ``first`` to ``last``."""
        logged = self._steps().where("date is not null").select("delivery_day", *KEY, "close")
        rows = self.stored.select(F.lit(None).cast("date").alias("delivery_day"), *KEY, "close").unionByName(logged)
        if first is not None:
            rows = rows.where(F.col("date").between(F.lit(first), F.lit(last)))
        newest = F.max(F.struct("delivery_day", "close")).alias("_n")
        return rows.groupBy(*KEY).agg(newest).select(*KEY, "_n.close").where("close is not null")

    def _new_closes(self, bars: DataFrame) -> DataFrame:
        """Per delivery day, the bars whose close differs from what it was before that day; NULL where it is gone."""
        last = F.max(F.struct("delivered_at", "file_id", "line_no", "close")).alias("_b")
        daily = bars.where("date is not null").groupBy(F.to_date("delivered_at").alias("delivery_day"), *KEY).agg(last)
        daily = materialize(daily.select("delivery_day", *KEY, rounded_4_or_fail(F.col("_b.close"), "close").cast("double").alias("close")))
        span = daily.agg(F.min("date"), F.max("date")).first()
        current = self.closes(*span).join(daily.select(*KEY).distinct(), KEY, "left_semi")
        known = current.select(F.lit(None).cast("date").alias("delivery_day"), *KEY, "close").unionByName(daily)
        before = F.lag("close").over(Window.partitionBy(*KEY).orderBy("delivery_day"))
        return known.withColumn("_before", before).where("delivery_day is not null and not close <=> _before").drop("_before")

    def advance(
        self, landed_files: DataFrame, vendor_rows: DataFrame, upto: dt.date | None = None, parsed: DataFrame | None = None
    ) -> None:
        """Apply all delivery days after the last completed start, through ``upto`` if it is given.

        ``parsed`` holds the bars of all these files, stored, if they are known already; several starts can share it.
        """
        starts = self.starts()
        day = F.to_date("delivered_at")

        def due(rows: DataFrame) -> DataFrame:
            rows = rows.where(day > F.lit(starts[-1][1])) if starts else rows
            return rows if upto is None else rows.where(day <= F.lit(upto))

        files = due(landed_files)
        newest = files.agg(F.max(day)).first()[0]
        if newest is None:
            return
        delivered = landed_bars(files, within_file_range(vendor_rows, files)) if parsed is None else due(parsed)
        bars = materialize(self._new_closes(delivered))
        states = self._steps().where("state is not null").groupBy("ticker").agg(F.max(F.struct("delivery_day", "state")).alias("_s"))
        states = states.select("ticker", "_s.state").join(bars.select("ticker").distinct(), "ticker", "left_semi")
        revised = bars.groupBy("ticker").agg(F.min("date").alias("first")).join(states, "ticker").where("first <= state.last_date")
        revised = materialize(revised.select("ticker"))
        history = self.closes().join(revised, "ticker", "left_semi") if starts else self.stored
        if starts and revised.isEmpty():
            history = self.stored.where(F.lit(False))
        seeds = states.join(revised, "ticker", "left_anti").unionByName(history, allowMissingColumns=True)

        def step(key: tuple, new: pa.Table, seed: pa.Table) -> pa.Table:
            series, ticker = _series(seed.to_pylist()), key[0].as_py()
            by_day: dict[dt.date, dict] = {}
            for row in new.to_pylist():
                by_day.setdefault(row["delivery_day"], {})[row["date"]] = row["close"]
            rows = [] if by_day else [{"delivery_day": None, "state": series.state()}]
            for delivered in sorted(by_day):
                rows += _changes(delivered, *series.apply(by_day[delivered]))
                rows.append({"delivery_day": delivered, "state": series.state()})
            return pa.Table.from_pylist([{"ticker": ticker} | r for r in rows], schema=_ARROW)

        folder = f"start-{uuid.uuid4().hex}"
        applied = bars.groupBy("ticker").cogroup(seeds.groupBy("ticker")).applyInArrow(step, _STEP)
        applied.write.parquet(f"{self.root}/{folder}")
        self._complete(folder, newest)

    def _complete(self, folder: str, upto: dt.date) -> None:
        self.spark.createDataFrame([(folder, upto)], "folder string, upto date").write.mode("append").parquet(f"{self.root}/done")


_NUMBER, _DATE = pa.float64(), pa.date32()
_ARROW = pa.schema(
    [("delivery_day", _DATE), ("date", _DATE), ("ticker", pa.string()), *[(c, _NUMBER) for c in VALUES]]
    + [(f"old_{c}", _NUMBER) for c in VALUES]
    + [("removed", pa.bool_()), ("state", pa.struct([
        ("last_date", _DATE), ("rows", pa.int64()), ("dates", pa.list_(_DATE)), ("closes", pa.list_(_NUMBER)), ("gain", _NUMBER), ("loss", _NUMBER),
    ]))]
)
