"""JSON record hand-off: both file layouts, both date forms, NULLs kept."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from barwise.sources.json_records import metric_records, read_bar_records, write_records
from barwise.tables import SourceTables

# Made-up bars for the test; one date as text, one as epoch milliseconds, one value missing.
RECORDS = [
    {"date": "2025-03-04", "ticker": "AAA.QM", "open": 10, "high": 11.5, "low": 9.5, "close": 11, "adj_close": None, "volume": 1200},
    {"date": 1741132800000, "ticker": "BBB.QS", "open": 1.25, "high": 1.3, "low": 1.2, "close": 1.28, "adj_close": 1.2, "volume": None},
]


def _expected():
    return sorted([
        (dt.date(2025, 3, 4), "AAA.QM", 10.0, 11.5, 9.5, 11.0, None, 1200.0),
        (dt.date(2025, 3, 5), "BBB.QS", 1.25, 1.3, 1.2, 1.28, 1.2, None),
    ])


def test_reads_json_lines_and_json_arrays(spark):
    root = tempfile.mkdtemp(prefix="barwise-json-")
    lines, arrays = os.path.join(root, "lines"), os.path.join(root, "arrays")
    os.makedirs(lines)
    os.makedirs(arrays)
    with open(os.path.join(lines, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in RECORDS) + "\n")
    with open(os.path.join(arrays, "part-0.json"), "w") as f:
        json.dump(RECORDS, f, indent=2)
    assert sorted(map(tuple, read_bar_records(spark, lines).collect())) == _expected()
    assert sorted(map(tuple, read_bar_records(spark, arrays, multi_line=True).collect())) == _expected()


def test_metric_records_keep_null_keys_and_drop_non_finite_numbers(spark):
    rows = [(1, dt.date(2025, 1, 2), "AAA", 10.0, float("nan"), None, float("inf"), 0.5, None)]
    schema = "id long, date date, ticker string, close double, ma7 double, ma30 double, rsi14 double, daily_return double, volatility double"
    rec = json.loads(metric_records(spark.createDataFrame(rows, schema)).first()["record"])
    assert rec == {
        "date": "2025-01-02", "ticker": "AAA", "close": 10.0, "ma7": None, "ma30": None,
        "rsi14": None, "daily_return": 0.5, "volatility": None,
    }


def test_written_files_hold_every_metric_row(spark, sf001):
    metrics = SourceTables(spark, sf001).stored_metrics
    path = os.path.join(tempfile.mkdtemp(prefix="barwise-json-"), "metrics")
    write_records(metric_records(metrics), path)
    names = [c for c in metrics.columns if c not in ("id", "processed_at")]
    lines = [json.loads(line) for n in os.listdir(path) if n.startswith("part-") for line in open(os.path.join(path, n))]
    assert all(list(line) == names for line in lines)
    found = sorted(tuple(str(v) if k < 2 else v for k, v in enumerate(line.values())) for line in lines)
    rows = metrics.select(*names).collect()
    want = sorted(tuple(str(v) if k < 2 else None if v is None else float(v) for k, v in enumerate(r)) for r in rows)
    assert [r[:2] for r in found] == [r[:2] for r in want] and found == want
