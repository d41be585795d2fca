"""Missing-file alerts on made-up attempts and deliveries: any order, any grouping, restarts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from barwise.streaming.alerts import MissingFileAlerts
from barwise.tables import LANDED_FILES, RUN_REQUESTS

START = dt.datetime(2025, 3, 1, 8)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def requests(spark):
    rows = [
        (1, ["AAA", "AAA", "BBB", None, "CCC", "DDD"], 0), (2, ["AAA", "bbb"], 300), (3, ["AAA"], None), (4, ["AAA", "BBB"], 600),
    ]
    made = [
        (i, "job", "scheduled", START.date(), "", "", names, 1, "success", START, None if m is None else at(m), None, None)
        for i, names, m in rows
    ]
    return spark.createDataFrame(made, RUN_REQUESTS)


#: Run, ticker and minutes after the start at which a file was delivered.
DELIVERIES = [(1, "AAA", 60), (1, "BBB", 60.5), (1, "CCC", 500), (1, "CCC", 30), (2, "AAA", 350), (2, "BBB", 310), (4, "AAA", 640), (9, "AAA", 1)]
MISSING = {(1, "BBB"), (1, "DDD"), (2, "bbb"), (4, "BBB")}


def land(spark, path, deliveries):
    for number, (run, ticker, minutes) in enumerate(deliveries):
        row = (number, run, ticker, at(minutes), "empty", None, ["Date"])
        spark.createDataFrame([row], LANDED_FILES).coalesce(1).write.mode("append").parquet(path)


def watch(spark, root, per_batch=3):
    return MissingFileAlerts(spark, f"{root}/landing", lambda: requests(spark), f"{root}/alerts", f"{root}/checkpoint", files_per_batch=per_batch)


def found(alerts) -> list:
    return sorted((r.run_id, r.ticker) for r in alerts.alerts().collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_grouping_do_not_matter(spark, seed):
    root, shuffled = tempfile.mkdtemp(prefix="barwise-alerts-"), random.Random(seed).sample(DELIVERIES, len(DELIVERIES))
    land(spark, f"{root}/landing", shuffled)
    alerts = watch(spark, root, per_batch=seed * 2)
    alerts.run_available()
    assert found(alerts) == sorted(MISSING)
    assert {r.due_at for r in alerts.alerts().collect()} == {at(60), at(360), at(660)}


def test_alerts_come_step_by_step_and_survive_a_stop(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="barwise-alerts-")
    early = [d for d in DELIVERIES if d[2] <= 320]
    land(spark, f"{root}/landing", early)
    watch(spark, root).run_available(at(61))
    assert found(watch(spark, root)) == [(1, "BBB"), (1, "DDD")]
    land(spark, f"{root}/landing", [d for d in DELIVERIES if d not in early])
    with monkeypatch.context() as patch:
        patch.setattr(MissingFileAlerts, "_complete", lambda *_: 1 / 0)  # stopped after its alerts were written
        with pytest.raises(ZeroDivisionError):
            watch(spark, root).run_available()
    assert found(watch(spark, root)) == [(1, "BBB"), (1, "DDD")]
    for _ in range(2):
        watch(spark, root).run_available()
        assert found(watch(spark, root)) == sorted(MISSING)
