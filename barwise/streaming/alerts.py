"""Alerts for requested files that have not arrived some time after their run attempt started.

File descriptions stream in from a landing folder. Each micro-batch notes the earliest delivery per attempt and ticker
in a folder of its own, so a replayed batch changes nothing. After catching up, deadlines are settled up to a time that
the caller names: by then every file delivered before that time must have landed. A file is judged by when it was
delivered, not by when the stream reads it, so the order and grouping of files never matter.

A settlement writes its alerts, and the deliveries that later deadlines still need, to a new folder, and counts only
once it is listed as done. A stopped run is simply settled again. Each settlement reads what the last one left open and
the batches since, never the whole past.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.storage import ntz_literal
from barwise.session import materialize
from barwise.tables import LANDED_FILES

_ARRIVAL = "run_id long, ticker string, delivered_at timestamp_ntz"
_ALERT = "run_id long, ticker string, dag_id string, logical_date date, due_at timestamp_ntz"
_DONE = "folder string, until timestamp_ntz, epoch long"
END_OF_TIME = dt.datetime(9999, 12, 31)


@dataclass
class MissingFileAlerts:
    """A restartable stream of file descriptions that raises one alert per attempt and ticker without a timely file.

    ``requests`` gives the run requests known by now. A request must be known before its deadline is settled.
    ``checkpoint`` is the stream's checkpoint folder, ``root`` holds the deliveries and alerts; use both again to resume.
    """

    spark: SparkSession
    landing_path: str
    requests: Callable[[], DataFrame]
    root: str
    checkpoint: str
    patience: dt.timedelta = dt.timedelta(hours=1)
    files_per_batch: int = 16

    def run_available(self, until: dt.datetime = END_OF_TIME) -> None:
        """Read every description present now, then settle all deadlines up to ``until``."""
        stream = self.spark.readStream.schema(LANDED_FILES).option("maxFilesPerTrigger", self.files_per_batch).parquet(self.landing_path)
        query = (
            stream.writeStream.foreachBatch(self._note)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self._settle(until)

    def alerts(self) -> DataFrame:
        """All alerts raised so far."""
        return self._read("alerts", _ALERT, self._done())

    def _note(self, batch: DataFrame, epoch: int) -> None:
        earliest = batch.groupBy("run_id", "ticker").agg(F.min("delivered_at").alias("delivered_at"))
        earliest.write.mode("overwrite").parquet(f"{self.root}/arrivals/epoch={epoch}")

    def _done(self) -> list:
        """Completed settlements, oldest first."""
        path = f"{self.root}/done"
        self.spark.createDataFrame([], _DONE).write.mode("ignore").parquet(path)
        return self.spark.read.schema(_DONE).parquet(path).orderBy("until", "epoch").collect()

    def _read(self, kind: str, schema: str, done: list) -> DataFrame:
        paths = [f"{self.root}/{row.folder}/{kind}" for row in done]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _arrivals(self, after: int) -> DataFrame:
        path = f"{self.root}/arrivals"
        self.spark.createDataFrame([], _ARRIVAL).write.mode("ignore").parquet(f"{path}/epoch=-1")
        return self.spark.read.schema(f"{_ARRIVAL}, epoch long").option("basePath", path).parquet(path).where(F.col("epoch") > after)

    def _settle(self, until: dt.datetime) -> None:
        done = self._done()
        since, epoch = (done[-1].until, done[-1].epoch) if done else (dt.datetime(1, 1, 1), -1)
        new = self._arrivals(epoch)
        newest = new.agg(F.max("epoch")).first()[0]
        if until <= since and newest is None:
            return
        both = self._read("open", _ARRIVAL, done[-1:]).unionByName(new.drop("epoch"))
        arrivals = materialize(both.groupBy("run_id", "ticker").agg(F.min("delivered_at").alias("delivered_at")))
        deadline = F.col("started_at") + F.lit(self.patience)
        attempts = self.requests().where("started_at is not null").withColumn("due_at", deadline)
        due = attempts.where((F.col("due_at") > ntz_literal(since)) & (F.col("due_at") <= ntz_literal(until)))
        wanted = due.select("run_id", F.explode(F.array_distinct("tickers")).alias("ticker"), "dag_id", "logical_date", "due_at")
        met = wanted.where("ticker is not null").join(arrivals, ["run_id", "ticker"], "left")
        missing = met.where(F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))).drop("delivered_at")
        settled = attempts.where(F.col("due_at") <= ntz_literal(until)).select("run_id")
        folder = f"settled-{uuid.uuid4().hex}"
        missing.write.parquet(f"{self.root}/{folder}/alerts")
        arrivals.join(settled, "run_id", "left_anti").write.parquet(f"{self.root}/{folder}/open")
        self._complete(folder, max(until, since), epoch if newest is None else newest)

    def _complete(self, folder: str, until: dt.datetime, epoch: int) -> None:
        row = self.spark.createDataFrame([(folder, until, epoch)], _DONE)
        row.write.mode("append").parquet(f"{self.root}/done")
