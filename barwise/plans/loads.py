"""Load jobs run against a warehouse seeded from the given table snapshots.

Each job below copies the raw and metric tables of ``data_dir`` into a fresh
warehouse folder on shared storage (next to the session's checkpoints), runs
the load there and returns what the job leaves behind, read back from the
written tables. The input folder itself is never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.storage import MART_VALUE_COLUMNS, ntz_literal
from barwise.operators import deliveries as D
from barwise.operators.gaps import backfill_ranges
from barwise.operators.indicators import indicators as compute_indicators
from barwise.operators.merge import BAR_VALUES, KEY, merge_by_key as merge_rows, quantize_mart, quantize_raw
from barwise.plans import jobs
from barwise.plans.gate import ATTEMPT_STATS_SQL
from barwise.plans.history import INDICATORS_SQL
from barwise.plans.landing import LANDED_BARS_SQL
from barwise.session import materialize, scratch_root
from barwise.sources import landed as L
from barwise.sources import published
from barwise.sources.json_records import metric_records, write_records
from barwise.sources.warehouse import METRICS, PRICES, Warehouse, seeded_warehouse
from barwise.tables import SourceTables

# Parameters of the example loads.
RAW_BATCH_MONTH = (dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1))
RAW_RUN_TS = dt.datetime(2025, 2, 1)
MART_BATCH_FROM = dt.date(2024, 10, 1)
MART_RUN_TS = dt.datetime(2025, 1, 2)
MERGE_MONTH = (dt.date(2025, 1, 1), dt.date(2025, 2, 1))
DAILY_RUN_DATE = dt.date(2026, 6, 30)
JOB_RUN_TS = dt.datetime(2027, 1, 1)


def _warehouse(spark: SparkSession, t: SourceTables) -> Warehouse:
    return seeded_warehouse(spark, f"{scratch_root(spark)}/warehouse", t.stored_prices, t.stored_metrics)


def january_batch(t: SourceTables) -> DataFrame:
    """Latest delivered bar per key among files delivered in January 2025."""
    lo, hi = RAW_BATCH_MONTH
    files = t.landed_files.where((F.col("delivered_at") >= ntz_literal(lo)) & (F.col("delivered_at") < ntz_literal(hi)))
    return D.latest_delivery(L.landed_bars(files, t.vendor_rows))


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog tables where they are absent and describe their columns; no row changes."""
    published.create_tables(spark)
    return published.describe_tables(spark)


def _publish(spark: SparkSession, data_dir: str) -> None:
    t = SourceTables(spark, data_dir)
    published.create_tables(spark)
    published.publish(t.stored_prices, t.stored_metrics)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish prices and metrics as named catalog tables and read both back side by side, one row per key."""
    _publish(spark, data_dir)
    return spark.sql(side_by_side_sql(published.catalog_name(PRICES), published.catalog_name(METRICS)))


def plan_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trading days still without bars after all runs, as date ranges to request per universe."""
    t = SourceTables(spark, data_dir)
    bars, _ = jobs.restate_history(t, _warehouse(spark, t), JOB_RUN_TS)
    return backfill_ranges(bars, t.listings, t.trading_calendar)


def salvage_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sound bars that came only in refused batches, added to the raw table after all runs are replayed."""
    t = SourceTables(spark, data_dir)
    wh = _warehouse(spark, t)
    batches = jobs.all_batches(t)
    jobs.restate_history(t, wh, JOB_RUN_TS, batches)
    return jobs.salvage_failed_batches(t, wh, JOB_RUN_TS, f"{scratch_root(spark)}/refused", batches)


def withdraw_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars that change when the scheduled runs of 2026-06-30 are taken back out of the replayed raw table."""
    t = SourceTables(spark, data_dir)
    wh = _warehouse(spark, t)
    batches = jobs.all_batches(t)
    jobs.restate_history(t, wh, JOB_RUN_TS, batches)
    return jobs.withdraw_runs(t, wh, DAILY_RUN_DATE, JOB_RUN_TS, batches)


def merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars with a January 2025 batch of latest deliveries merged in by key."""
    t = SourceTables(spark, data_dir)
    target = t.stored_prices.select(*KEY, *[F.col(c).cast("double").alias(c) for c in BAR_VALUES])
    lo, hi = MERGE_MONTH
    month = (F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi))
    batch = materialize(D.latest_delivery(L.landed_bars(t.landed_files, t.vendor_rows).where(month)))  # the merge reads it twice
    return merge_rows(target, batch, [*KEY, *BAR_VALUES])


def _raw_upsert(spark: SparkSession, data_dir: str):
    t = SourceTables(spark, data_dir)
    wh = _warehouse(spark, t)
    batch = materialize(quantize_raw(january_batch(t)))
    wh.upsert(PRICES.name, batch, RAW_RUN_TS)
    return t, wh, batch


def upsert_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after upserting the January 2025 deliveries."""
    _, wh, _ = _raw_upsert(spark, data_dir)
    return wh.read(PRICES.name)


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stamps after the raw upsert; every batch key is stamped, changed or not."""
    _, wh, batch = _raw_upsert(spark, data_dir)
    keys = batch.select(*KEY, F.lit(True).alias("_b"))
    table = wh.read(PRICES.name).join(keys, KEY, "left")
    return table.select(*KEY, "ingested_at", F.coalesce("_b", F.lit(False)).alias("stamped"))


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids after the raw upsert: stored keys keep theirs, new keys get one derived from the key."""
    t, wh, _ = _raw_upsert(spark, data_dir)
    old = t.stored_prices.select(*KEY, F.lit(False).alias("_old"))
    table = wh.read(PRICES.name).join(old, KEY, "left")
    return table.select(*KEY, "id", F.col("_old").isNull().alias("is_new"))


def upsert_mart_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric table after upserting recomputed indicators from October 2024 on."""
    t = SourceTables(spark, data_dir)
    wh = _warehouse(spark, t)
    rows = compute_indicators(t.stored_prices).where(F.col("date") >= F.lit(MART_BATCH_FROM))
    wh.upsert(METRICS.name, materialize(quantize_mart(rows)), MART_RUN_TS)
    return wh.read(METRICS.name)


def repair_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows rebuilt from the full price history where stored ones are missing or differ."""
    t = SourceTables(spark, data_dir)
    wh = _warehouse(spark, t)
    fresh = quantize_mart(compute_indicators(t.stored_prices))
    stored = t.stored_metrics.select(*KEY, *[F.col(c).alias(f"_s_{c}") for c in MART_VALUE_COLUMNS], F.lit(True).alias("_s"))
    joined = fresh.join(stored, KEY, "left")
    differs = F.lit(False)
    for c in MART_VALUE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    action = F.when(F.col("_s").isNull(), F.lit("insert")).when(differs, F.lit("update"))
    changes = materialize(joined.withColumn("action", action).where(F.col("action").isNotNull()))
    wh.upsert(METRICS.name, changes.select(*KEY, *MART_VALUE_COLUMNS), JOB_RUN_TS)
    return changes.select(*KEY, *[F.col(c).cast("double").alias(c) for c in MART_VALUE_COLUMNS], "action")


def write_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows as JSON objects that keep NULL keys, written as JSON Lines text files."""
    records = materialize(metric_records(SourceTables(spark, data_dir).stored_metrics))
    write_records(records, f"{scratch_root(spark)}/metric_records")
    return records


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled daily job for 2026-06-30: metric rows it writes, from stored history."""
    t = SourceTables(spark, data_dir)
    written, _ = jobs.daily_run(t, _warehouse(spark, t), DAILY_RUN_DATE, JOB_RUN_TS)
    return written


def daily_run_window_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for 2026-06-30 computing indicators over the fetched window only."""
    t = SourceTables(spark, data_dir)
    written, _ = jobs.daily_run(t, _warehouse(spark, t), DAILY_RUN_DATE, JOB_RUN_TS, history="window")
    return written


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All manual backfills: metric rows they rebuild from stored history."""
    t = SourceTables(spark, data_dir)
    written, _ = jobs.backfill_run(t, _warehouse(spark, t), JOB_RUN_TS)
    return written


def backfill_one_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest manual backfill that passes the gate, loaded alone: metric rows it rebuilds."""
    t = SourceTables(spark, data_dir)
    written, _ = jobs.backfill_one_run(t, _warehouse(spark, t), JOB_RUN_TS)
    return written


def history_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scheduled runs applied step by step versus all at once: differing rows per table."""
    t = SourceTables(spark, data_dir)
    scheduled = t.run_requests.where("run_kind = 'scheduled'").select("logical_date").distinct()
    run_dates = [row["logical_date"] for row in scheduled.collect()]
    root = scratch_root(spark)
    incremental = seeded_warehouse(spark, f"{root}/incremental", t.stored_prices, t.stored_metrics)
    full = seeded_warehouse(spark, f"{root}/full", t.stored_prices, t.stored_metrics)
    return jobs.history_equivalence(t, incremental, full, run_dates, JOB_RUN_TS)


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after replaying every run in order."""
    t = SourceTables(spark, data_dir)
    table, _ = jobs.restate_history(t, _warehouse(spark, t), JOB_RUN_TS)
    return table.select(*KEY, *BAR_VALUES)


def side_by_side_sql(prices: str, metrics: str) -> str:
    """Prices and metrics of each key found in either table, in SQL that Spark and DuckDB both read."""
    return f"""SELECT date, ticker, p.open, p.high, p.low, p.close, p.adj_close, p.volume,
  m.close AS metric_close, m.ma7, m.ma30, m.rsi14, m.daily_return, m.volatility
FROM {prices} p FULL JOIN {metrics} m USING (date, ticker)"""


# --- reference SQL -------------------------------------------------------------------------

PUBLISH_WAREHOUSE_SQL = side_by_side_sql("stored_prices", "stored_metrics")

MERGE_BY_KEY_SQL = f"""WITH latest AS (
  SELECT * FROM ({LANDED_BARS_SQL}) WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY delivered_at DESC, file_id DESC, line_no DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
    adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1),
batch AS (SELECT * FROM latest WHERE date >= DATE '2025-01-01' AND date < DATE '2025-02-01')
SELECT date, ticker, open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close,
  adj_close::DOUBLE AS adj_close, volume::DOUBLE AS volume, 'stored' AS origin
FROM stored_prices s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.date = s.date AND b.ticker = s.ticker)
UNION ALL
SELECT date, ticker, open, high, low, close, adj_close, volume, 'batch' AS origin FROM batch"""

_JAN_BATCH = f"""SELECT * FROM ({LANDED_BARS_SQL})
WHERE date IS NOT NULL AND delivered_at >= TIMESTAMP '2025-01-01' AND delivered_at < TIMESTAMP '2025-02-01'
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY delivered_at DESC, file_id DESC, line_no DESC,
  open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
  adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1"""

AUDIT_STAMP_SQL = f"""SELECT date, ticker, ingested_at, false AS stamped FROM stored_prices s
WHERE NOT EXISTS (SELECT 1 FROM ({_JAN_BATCH}) b WHERE b.date = s.date AND b.ticker = s.ticker)
UNION ALL SELECT date, ticker, TIMESTAMP '2025-02-01 00:00:00' AS ingested_at, true AS stamped FROM ({_JAN_BATCH})"""

# Raw table after the January upsert, without the id (new ids are not fixed by value).
UPSERT_RAW_PRICES_VALUES_SQL = f"""SELECT date, ticker, open, high, low, close, adj_close, volume, ingested_at FROM stored_prices s
WHERE NOT EXISTS (SELECT 1 FROM ({_JAN_BATCH}) b WHERE b.date = s.date AND b.ticker = s.ticker)
UNION ALL SELECT date, ticker,
  CAST(CAST(open AS DECIMAL(38,10)) AS DECIMAL(12,4)), CAST(CAST(high AS DECIMAL(38,10)) AS DECIMAL(12,4)),
  CAST(CAST(low AS DECIMAL(38,10)) AS DECIMAL(12,4)), CAST(CAST(close AS DECIMAL(38,10)) AS DECIMAL(12,4)),
  CAST(CAST(adj_close AS DECIMAL(38,10)) AS DECIMAL(12,4)), CAST(round(volume) AS BIGINT),
  TIMESTAMP '2025-02-01 00:00:00' FROM ({_JAN_BATCH})"""

# Metric table after the October-on upsert, without the id.
UPSERT_MART_METRICS_VALUES_SQL = f"""WITH b AS (
  SELECT date, ticker,
    CAST(CAST(close AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS close, CAST(CAST(ma7 AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS ma7,
    CAST(CAST(ma30 AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS ma30, CAST(CAST(rsi14 AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS rsi14,
    CAST(CAST(daily_return AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS daily_return,
    CAST(CAST(volatility AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS volatility
  FROM ({INDICATORS_SQL}) WHERE date >= DATE '2024-10-01')
SELECT date, ticker, close, ma7, ma30, rsi14, daily_return, volatility, processed_at FROM stored_metrics s
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.date = s.date AND b.ticker = s.ticker)
UNION ALL SELECT *, TIMESTAMP '2025-01-02 00:00:00' FROM b"""

REPAIR_MART_HISTORY_SQL = f"""WITH f AS (
  SELECT date, ticker,
    CAST(CAST(close AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS close, CAST(CAST(ma7 AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS ma7,
    CAST(CAST(ma30 AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS ma30, CAST(CAST(rsi14 AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS rsi14,
    CAST(CAST(daily_return AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS daily_return,
    CAST(CAST(volatility AS DECIMAL(38,10)) AS DECIMAL(8,4)) AS volatility
  FROM ({INDICATORS_SQL}))
SELECT f.date, f.ticker, f.close::DOUBLE AS close, f.ma7::DOUBLE AS ma7, f.ma30::DOUBLE AS ma30, f.rsi14::DOUBLE AS rsi14,
  f.daily_return::DOUBLE AS daily_return, f.volatility::DOUBLE AS volatility,
  CASE WHEN s.ticker IS NULL THEN 'insert' ELSE 'update' END AS action
FROM f LEFT JOIN stored_metrics s USING (date, ticker)
WHERE s.ticker IS NULL OR f.close IS DISTINCT FROM s.close OR f.ma7 IS DISTINCT FROM s.ma7 OR f.ma30 IS DISTINCT FROM s.ma30
  OR f.rsi14 IS DISTINCT FROM s.rsi14 OR f.daily_return IS DISTINCT FROM s.daily_return OR f.volatility IS DISTINCT FROM s.volatility"""

_LAST_WITH_FILES = """SELECT * FROM run_requests WHERE run_id IN (SELECT run_id FROM landed_files)
QUALIFY row_number() OVER (PARTITION BY dag_id, run_kind, logical_date ORDER BY attempt DESC, run_id DESC) = 1"""


def _replayed_sql(runs: str) -> str:
    """The raw table after a replay of ``runs``, the last attempts to apply."""
    return f"""WITH att AS ({runs}),
ok AS (SELECT run_id FROM ({ATTEMPT_STATS_SQL}) WHERE rows > 0 AND null_date = 0 AND null_ticker = 0 AND null_close = 0
       AND duplicate_keys = 0 AND negative_close = 0 AND negative_volume = 0),
win AS (SELECT b.*, a.started_at FROM ({LANDED_BARS_SQL}) b JOIN att a USING (run_id) WHERE b.run_id IN (SELECT run_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY b.date, b.ticker ORDER BY a.started_at DESC NULLS LAST, b.run_id DESC,
    b.delivered_at DESC, b.file_id DESC, b.line_no DESC) = 1)
SELECT date, ticker, open, high, low, close, adj_close, volume FROM stored_prices s
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.date = s.date AND w.ticker = s.ticker)
UNION ALL SELECT date, ticker,
  CAST(CAST(open AS DECIMAL(38,10)) AS DECIMAL(12,4)), CAST(CAST(high AS DECIMAL(38,10)) AS DECIMAL(12,4)),
  CAST(CAST(low AS DECIMAL(38,10)) AS DECIMAL(12,4)), CAST(CAST(close AS DECIMAL(38,10)) AS DECIMAL(12,4)),
  CAST(CAST(adj_close AS DECIMAL(38,10)) AS DECIMAL(12,4)), CAST(round(volume) AS BIGINT) FROM win"""


RESTATE_HISTORY_SQL = _replayed_sql(_LAST_WITH_FILES)

_WITHOUT_A_DAY = f"FROM ({_LAST_WITH_FILES}) WHERE NOT (run_kind = 'scheduled' AND logical_date = DATE '{DAILY_RUN_DATE}')"
REPLAYED_WITHOUT_A_DAY_SQL = _replayed_sql(_WITHOUT_A_DAY)
WITHDRAW_RUN_SQL = f"""SELECT b.date, b.ticker, {", ".join(f"a.{c}" for c in BAR_VALUES)}, CASE WHEN a.ticker IS NULL THEN 'delete' ELSE 'restore' END AS action
FROM ({RESTATE_HISTORY_SQL}) b LEFT JOIN ({REPLAYED_WITHOUT_A_DAY_SQL}) a USING (date, ticker)
WHERE a.ticker IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in BAR_VALUES)}"""

PLAN_BACKFILLS_SQL = f"""WITH bars AS (SELECT date, ticker FROM ({RESTATE_HISTORY_SQL}) WHERE close IS NOT NULL),
span AS (SELECT universe, min(date) AS lo, max(date) AS hi FROM bars JOIN listings USING (ticker) WHERE universe IS NOT NULL GROUP BY universe),
due AS (SELECT l.universe, l.ticker, c.cal_date AS day FROM listings l JOIN span s USING (universe)
  JOIN (SELECT DISTINCT exchange_code, cal_date FROM trading_calendar WHERE is_open) c USING (exchange_code)
  WHERE c.cal_date BETWEEN s.lo AND s.hi AND c.cal_date >= l.listed_on AND (l.delisted_on IS NULL OR c.cal_date <= l.delisted_on)),
days AS (SELECT d.universe, d.day, count(*) FILTER (WHERE b.ticker IS NULL) AS missing
  FROM due d LEFT JOIN bars b ON b.ticker = d.ticker AND b.date = d.day GROUP BY d.universe, d.day),
runs AS (SELECT *, row_number() OVER (PARTITION BY universe ORDER BY day)
    - row_number() OVER (PARTITION BY universe, missing > 0 ORDER BY day) AS run FROM days)
SELECT universe, min(day) AS range_start, CAST(max(day) + 1 AS DATE) AS range_end, sum(missing)::BIGINT AS missing_bars
FROM runs WHERE missing > 0 GROUP BY universe, run"""

_TYPED = ", ".join(
    f"TRY_CAST(TRY_CAST({c} AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS q_{c}" for c in BAR_VALUES if c != "volume"
) + ", TRY_CAST(round(volume) AS BIGINT) AS q_volume"
_FITS = " AND ".join(f"({c} IS NULL OR q_{c} IS NOT NULL)" for c in BAR_VALUES)

SALVAGE_FAILED_BATCHES_SQL = f"""WITH att AS ({_LAST_WITH_FILES}),
ok AS (SELECT run_id FROM ({ATTEMPT_STATS_SQL}) WHERE rows > 0 AND null_date = 0 AND null_ticker = 0 AND null_close = 0
       AND duplicate_keys = 0 AND negative_close = 0 AND negative_volume = 0),
sound AS (SELECT *, {_TYPED} FROM ({LANDED_BARS_SQL})
  WHERE run_id IN (SELECT run_id FROM att) AND run_id NOT IN (SELECT run_id FROM ok)
    AND date IS NOT NULL AND ticker IS NOT NULL AND close >= 0 AND (volume IS NULL OR volume >= 0) AND length(ticker) <= 20)
SELECT date, ticker, {", ".join(f"q_{c} AS {c}" for c in BAR_VALUES)}, run_id
FROM sound s WHERE {_FITS}
  AND NOT EXISTS (SELECT 1 FROM ({RESTATE_HISTORY_SQL}) r WHERE r.date = s.date AND r.ticker = s.ticker)
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY delivered_at DESC, file_id DESC, line_no DESC,
  {", ".join(f"q_{c} DESC NULLS LAST" for c in BAR_VALUES)}) = 1"""
