"""How lines, bars and intermediate results travel: compact, and without pairing every request with every version."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators.deliveries import BAR_VALUES, bar_versions, bars_known_at, duplicate_landings, latest_delivery
from barwise.operators.quality import batch_stats, set_aside
from barwise.plans import  findings, loads
from barwise.session import materialize
from barwise.sources.landed import cell_texts, current_bars, landed_bars
from barwise.tables import LANDED_FILES, VENDOR_ROWS

AT = dt.datetime(2025, 1, 2)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landed(spark, lines):
    headers = ["Date", "Close", "Volume"]
    files = spark.createDataFrame([(1, 1, "AAA", AT, "ok", None, headers)], LANDED_FILES)
    return files, spark.createDataFrame([(1, "AAA", k, cells) for k, cells in enumerate(lines)], VENDOR_ROWS)


def test_materialize_stores_columns(spark):
    rows = spark.range(1000).select("id", F.lit("the same text").alias("text"))
    stored = materialize(rows)
    assert stored.inputFiles() and all(name.endswith(".parquet") for name in stored.inputFiles())
    assert sorted(stored.collect()) == sorted(rows.collect())


def test_lines_with_separators_and_missing_cells_keep_their_texts(spark):
    lines = [["2025-01-02", "1|2", "3"], ["2025-01-03", None, "4"], ["2025-01-04", "5", ""], ["2025-01-05", "6"], []]
    files, rows = _landed(spark, lines)
    texts = cell_texts(files, rows, ["close", "volume"])
    assert sorted(r.text for r in texts.collect()) == ["", "1|2", "3", "4", "5", "6"]
    bars = {r.line_no: (r.close, r.volume) for r in landed_bars(files, rows).collect()}
    assert bars == {0: (None, 3.0), 1: (None, 4.0), 2: (5.0, None), 3: (6.0, None), 4: (None, None)}


def test_lines_are_neither_sorted_nor_joined_to_a_broadcast(spark):
    plan = _plan(landed_bars(*_landed(spark, [["2025-01-02", "1", "3"]])))
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


def test_current_bars_are_those_of_the_latest_delivery(spark):
    """Made-up files: an older one, one with a date in another column, two delivered at once, a failed one and another ticker."""
    hour, layout = dt.timedelta(hours=1), ["Date", "Close", "Volume"]
    files = [
        (1, 1, "AAA", AT, "ok", None, layout), (2, 1, "AAA", AT + hour, "ok", None, ["Close", "Note", "Date"]),
        (3, 1, "AAA", AT + hour, "ok", None, layout), (4, 1, "AAA", AT + 2 * hour, "error", None, layout), (5, 1, "BBB", AT, "ok", None, layout),
    ]
    lines = [(f, "AAA", n, [f"2025-01-{day}", str(f), str(n)]) for f in (1, 3, 4, 5) for n, day in enumerate(["30", "31", "31", "bad"]) if f != 3 or n]
    lines += [(1, "AAA", 9, ["2025-02-01", "1", "9"]), *[(2, "AAA", n, ["2", "2025-02-01", f"2025-01-{day}"]) for n, day in enumerate(["29", "30", "31"])]]
    files, rows = spark.createDataFrame(files, LANDED_FILES), spark.createDataFrame(lines, VENDOR_ROWS)
    current = current_bars(files, rows)
    kept = sorted((r.ticker, r.date.isoformat(), r.file_id) for r in current.collect())
    assert kept == [
        ("AAA", "2025-01-29", 2), ("AAA", "2025-01-30", 2), ("AAA", "2025-01-31", 3), ("AAA", "2025-01-31", 3), ("AAA", "2025-02-01", 1),
        ("BBB", "2025-01-30", 5), ("BBB", "2025-01-31", 5), ("BBB", "2025-01-31", 5),
    ]
    latest = [sorted(latest_delivery(bars).drop("deliveries").collect()) for bars in (current, landed_bars(files, rows))]
    assert latest[0] == latest[1]


@pytest.mark.parametrize("job", [findings.rolling_median_outliers])
def test_only_current_bars_are_compared(spark, odd, job):
    assert "_current" in _plan(job(spark, odd))


def test_bars_move_once_to_find_their_versions(spark):
    bars = spark.createDataFrame(
        [(dt.date(2025, 1, 2), "AAA", AT, 1, 1, *[1.0] * 6)],
        "date date, ticker string, delivered_at timestamp_ntz, file_id long, line_no int, " + ", ".join(f"{c} double" for c in BAR_VALUES),
    )
    assert _plan(bar_versions(bars)).count("Exchange hashpartitioning") == 1


def test_known_bars_are_found_without_pairing_requests_and_versions(spark):
    day, hour = dt.date(2025, 1, 2), dt.timedelta(hours=1)
    versions = [(day, "AAA", AT + k * hour, AT + (k + 1) * hour if k < 9 else None, *[float(k)] * 6) for k in range(10)]
    schema = "date date, ticker string, valid_from timestamp_ntz, valid_to timestamp_ntz, " + ", ".join(f"{c} double" for c in BAR_VALUES)
    requests = [(k, AT + (k - 1) * hour, ["AAA", "BBB"], day, day + dt.timedelta(days=1)) for k in range(13)]
    asked = spark.createDataFrame(requests, "run_id long, known_at timestamp_ntz, tickers array<string>, range_start date, range_end date")
    found = bars_known_at(materialize(spark.createDataFrame(versions, schema)), asked)
    assert {r.run_id: r.close for r in found.collect()} == {k: float(min(k - 1, 9)) for k in range(1, 13)}
    joins = [line for line in _plan(found).splitlines() if "Join" in line]
    assert joins and not any("valid_from" in line or "known_at" in line for line in joins)


def test_only_lines_with_a_repeated_hash_are_compared_whole(spark):
    _, rows = _landed(spark, [["2025-01-02", "1", "3"], ["2025-01-03", "1", "3"]])
    found = duplicate_landings(rows.union(rows.where("line_no = 1")))
    assert [(r.line_no, r.copies) for r in found.collect()] == [(1, 2)]
    assert "LeftSemi" in _plan(found)


def test_bars_carry_columns_of_their_file_without_another_join(spark):
    files, rows = _landed(spark, [["2025-01-02", "1", "3"]])
    bars = landed_bars(files.withColumn("started_at", F.col("delivered_at")), rows, ["started_at"])
    assert bars.first().started_at == AT
    assert _plan(bars).count("Join") == 1


def test_days_of_a_batch_are_checked_by_month(spark):
    days = [dt.date(2025, 1, 1), *[dt.date(2025, 1, 31)] * 3, dt.date(2025, 2, 1), None, None]
    bars = spark.createDataFrame([(1, day, ticker, 1.0, 1.0) for day in days for ticker in ("AAA", None)], "run_id long, date date, ticker string, close double, volume double")
    stats = batch_stats(bars, "run_id")
    found = stats.first()
    assert (found["rows"], found["null_date"], found["null_ticker"], found["duplicate_keys"]) == (14, 4, 7, 6)
    moved = [line for line in _plan(stats).splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("date#" in line for line in moved)


def test_merge_reads_landed_lines_once(spark, odd):
    assert "vendor_rows" not in _plan(loads.merge_by_key(spark, odd))


def test_rejected_and_clean_bars_are_written_in_one_pass(spark, tmp_path):
    day = dt.date(2025, 1, 2)
    rows = [(1, day, "AAA", 5.0, None), (2, None, "AAA", 5.0, 1.0), (3, day, "AAA", -1.0, 1.0), (4, day, "AAA", 5.0, -1.0)]
    parsed = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(rows, 1).map(lambda row: parsed.add(1) or row)
    bars = spark.createDataFrame(rdd, "line_no int, date date, ticker string, close double, volume double")
    rejected, clean = set_aside(bars, f"{tmp_path}/judged")
    assert {r.line_no: r.reason for r in rejected.collect()} == {2: "null_date", 3: "negative_close", 4: "negative_volume"}
    assert clean.columns == bars.columns and [r.line_no for r in clean.collect()] == [1]
    assert parsed.value == len(rows)
    rejected, clean = set_aside(bars.where("line_no = 1"), f"{tmp_path}/all_clean")
    assert rejected.count() == 0 and clean.count() == 1
