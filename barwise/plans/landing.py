"""Jobs over landed vendor files: the normalised scan and its diagnostics.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over the input tables registered as views under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.parsing import BAR_FIELDS, NUMERIC_FIELDS, TWO_LEVEL_HEADER, parse_date, parse_number
from barwise.operators import deliveries as D
from barwise.operators import quality as Q
from barwise.operators import ranges as R
from barwise.plans import sqltext as S
from barwise.session import scratch_root
from barwise.sources import landed as L
from barwise.tables import SourceTables

# Parameters of the example runs the range jobs select for.
RUN_DATE = dt.date(2026, 6, 30)
BACKFILL_START = "2025-03-01"
BACKFILL_END = "2025-06-01"
UNIVERSE = "bars_daily_00_0"


def _scan(t: SourceTables) -> DataFrame:
    return L.scan_prices(t.landed_files, t.vendor_rows)


def _bars(t: SourceTables) -> DataFrame:
    return L.landed_bars(t.landed_files, t.vendor_rows)


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of an 'ok' landed file as one normalised, typed daily bar."""
    return _scan(SourceTables(spark, data_dir))


def tag_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of an 'ok' file labelled with the ticker requested for its file."""
    t = SourceTables(spark, data_dir)
    return L.tag_ticker(t.landed_files, t.vendor_rows)


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed header with two-level tuples reduced to their first level."""
    return L.flatten_headers(SourceTables(spark, data_dir).landed_files)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed header normalised to a column name, flagged when it names a bar column."""
    return L.normalize_headers(SourceTables(spark, data_dir).landed_files)


def fill_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, the bar columns the load will add as all-NULL."""
    return L.missing_columns(SourceTables(spark, data_dir).landed_files)


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 'ok' file, the first required bar column its header set lacks."""
    return L.first_missing_column(SourceTables(spark, data_dir).landed_files)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: whether its ticker arrived, how many bars and which dates."""
    t = SourceTables(spark, data_dir)
    return L.source_coverage(t.landed_files, t.vendor_rows)


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of the landed files with the calendar date it denotes."""
    t = SourceTables(spark, data_dir)
    texts = L.cell_texts(t.landed_files, t.vendor_rows, ["date"]).select("text").distinct()
    return texts.select("text", parse_date(F.col("text")).alias("date"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct price or volume text of the landed files with its numeric value."""
    t = SourceTables(spark, data_dir)
    texts = L.cell_texts(t.landed_files, t.vendor_rows, NUMERIC_FIELDS).select("text").distinct()
    return texts.select("text", parse_number(F.col("text")).alias("value"))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric bar column: NaN or infinite cells, and NULLs after they are cleared."""
    t = SourceTables(spark, data_dir)
    return L.non_finite_counts(t.landed_files, t.vendor_rows)


def adj_close_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted close per bar, copied from close only for files without that column."""
    bars = _bars(SourceTables(spark, data_dir))
    return bars.select("file_id", "line_no", "close", "adj_close", F.col("adj_from_close").alias("from_close"))


def project_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight bar columns of every scanned bar, in their fixed order."""
    return _scan(SourceTables(spark, data_dir)).select(*L.BAR_COLUMNS)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars and landed bars in one schema, duplicates kept."""
    t = SourceTables(spark, data_dir)
    stored = t.stored_prices.select(
        "date", "ticker", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FIELDS]
    ).withColumn("origin", F.lit("stored"))
    landed = _scan(t).select(*L.BAR_COLUMNS).withColumn("origin", F.lit("landed"))
    return stored.unionByName(landed)


def filter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned bars of one universe's tickers and the benchmark index."""
    t = SourceTables(spark, data_dir)
    return R.filter_tickers(_scan(t), t.listings, UNIVERSE).select(*L.SCAN_COLUMNS)


def lookback_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned bars in the daily run's 61-day window ending on the run date."""
    return R.lookback_range(_scan(SourceTables(spark, data_dir)), RUN_DATE)


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned bars in an explicit backfill range, end excluded."""
    return R.backfill_range(_scan(SourceTables(spark, data_dir)), BACKFILL_START, BACKFILL_END, RUN_DATE)


def latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and ticker, the bar of the most recent delivery."""
    out = D.latest_delivery(_bars(SourceTables(spark, data_dir)))
    return out.select("date", "ticker", *D.BAR_VALUES, "file_id", F.col("deliveries").cast("long"))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose close changed between deliveries, first and last value."""
    return D.bar_revisions(_bars(SourceTables(spark, data_dir)))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor lines that landed more than once as identical rows."""
    return D.duplicate_landings(SourceTables(spark, data_dir).vendor_rows)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived more than an hour after their attempt started."""
    t = SourceTables(spark, data_dir)
    return D.late_deliveries(t.landed_files, t.run_requests)


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers delivered per day, from a HyperLogLog sketch."""
    return D.approx_daily_coverage(SourceTables(spark, data_dir).landed_files)


def storage_overflow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed prices and volumes that would not fit the stored types."""
    return Q.overflow_report(_scan(SourceTables(spark, data_dir)))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars that would break the tables' key constraints."""
    return Q.constraint_report(_scan(SourceTables(spark, data_dir)))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bars set aside by a row rule, with the reason, read back from their partition.

    The clean bars that remain are written next to it, ready to load.
    """
    rejected, _ = Q.set_aside(_scan(SourceTables(spark, data_dir)), f"{scratch_root(spark)}/judged_bars")
    return rejected.select("file_id", "line_no", "reason")


# --- reference SQL -------------------------------------------------------------------------

_POS = ",\n  ".join(f"list_position(names, {S.lit(f)}) AS p_{f}" for f in BAR_FIELDS)
_CELL = ",\n  ".join(f"CASE WHEN p_{f} IS NOT NULL THEN v.cells[p_{f}] END AS t_{f}" for f in BAR_FIELDS)
_NUM = ",\n  ".join(f"{S.number('t_' + f)} AS n_{f}" for f in NUMERIC_FIELDS)

LANDED_LAYOUTS_SQL = f"""SELECT file_id, run_id, ticker, delivered_at, status, headers,
  list_transform(headers, lambda h: {S.header_name('h')}) AS names
FROM landed_files"""

LANDED_PARSED_SQL = S.with_ctes(
    {
        "lay": f"SELECT *,\n  {_POS}\nFROM ({LANDED_LAYOUTS_SQL})",
        "cells": f"SELECT v.file_id, v.line_no, l.ticker, l.run_id, l.delivered_at, l.p_adj_close IS NULL AS adj_from_close,\n  {_CELL}\nFROM vendor_rows v JOIN lay l USING (file_id) WHERE l.status = 'ok'",
    },
    f"SELECT file_id, line_no, ticker, run_id, delivered_at, adj_from_close, {S.date('t_date')} AS date,\n  {_NUM}\nFROM cells",
)

LANDED_BARS_SQL = f"""SELECT file_id, line_no, date, ticker,
  {S.finite('n_open')} AS open, {S.finite('n_high')} AS high, {S.finite('n_low')} AS low,
  {S.finite('n_close')} AS close,
  CASE WHEN adj_from_close THEN {S.finite('n_close')} ELSE {S.finite('n_adj_close')} END AS adj_close,
  {S.finite('n_volume')} AS volume, run_id, delivered_at, adj_from_close
FROM ({LANDED_PARSED_SQL})"""

SCAN_PRICES_SQL = f"SELECT file_id, line_no, date, ticker, open, high, low, close, adj_close, volume FROM ({LANDED_BARS_SQL})"

_NAN_ROWS = " UNION ALL ".join(
    f"SELECT {S.lit(c)} AS column, count(*) FILTER (WHERE NOT isfinite({v}))::BIGINT AS non_finite, "
    f"count(*) FILTER (WHERE {v} IS NULL OR NOT isfinite({v}))::BIGINT AS nulls_after FROM ({LANDED_PARSED_SQL})"
    for c, v in [(f, "CASE WHEN adj_from_close THEN n_close ELSE n_adj_close END" if f == "adj_close" else f"n_{f}") for f in NUMERIC_FIELDS]
)
NAN_TO_NULL_SQL = _NAN_ROWS

TAG_TICKER_SQL = "SELECT v.file_id, v.line_no, f.ticker FROM vendor_rows v JOIN landed_files f USING (file_id) WHERE f.status = 'ok'"

FLATTEN_HEADERS_SQL = f"""SELECT file_id, CAST(pos AS INTEGER) AS position,
  CASE WHEN regexp_full_match(h, {S.lit(TWO_LEVEL_HEADER)}) THEN regexp_extract(h, {S.lit(TWO_LEVEL_HEADER)}, 1) ELSE h END AS header
FROM (SELECT file_id, unnest(headers) AS h, generate_subscripts(headers, 1) AS pos FROM landed_files)"""

NORMALIZE_HEADERS_SQL = f"""SELECT file_id, CAST(pos AS INTEGER) AS position, name,
  name IN ('date', 'open', 'high', 'low', 'close', 'adj_close', 'volume') AS known
FROM (SELECT file_id, pos, {S.header_name('h')} AS name
      FROM (SELECT file_id, unnest(headers) AS h, generate_subscripts(headers, 1) AS pos FROM landed_files))"""

FILL_MISSING_COLUMNS_SQL = f"""SELECT file_id,
  list_filter(['date', 'open', 'high', 'low', 'close', 'volume'], lambda c: NOT list_contains(names, c)) AS missing
FROM ({LANDED_LAYOUTS_SQL})"""

DQ_REQUIRED_COLUMNS_SQL = f"""SELECT file_id,
  list_filter(['date', 'open', 'high', 'low', 'close', 'adj_close', 'volume'], lambda c: NOT list_contains(names, c))[1] AS first_missing
FROM ({LANDED_LAYOUTS_SQL}) WHERE status = 'ok'"""

SOURCE_COVERAGE_SQL = f"""SELECT f.file_id, f.run_id, f.ticker, f.status, COALESCE(b.bars, 0)::BIGINT AS bars, b.first_date, b.last_date
FROM landed_files f LEFT JOIN (
  SELECT file_id, count(*) AS bars, min(date) AS first_date, max(date) AS last_date FROM ({LANDED_BARS_SQL}) GROUP BY file_id
) b USING (file_id)"""

_CELL_TEXTS_SQL = f"""SELECT l.names[c.pos] AS field, c.text
FROM (SELECT file_id, unnest(cells) AS text, generate_subscripts(cells, 1) AS pos FROM vendor_rows) c
JOIN ({LANDED_LAYOUTS_SQL}) l USING (file_id) WHERE c.text IS NOT NULL"""

NORMALIZE_DATE_SQL = f"""SELECT text, {S.date('text')} AS date
FROM (SELECT DISTINCT text FROM ({_CELL_TEXTS_SQL}) WHERE field = 'date')"""

COERCE_NUMERIC_SQL = f"""SELECT text, {S.number('text')} AS value
FROM (SELECT DISTINCT text FROM ({_CELL_TEXTS_SQL}) WHERE field IN ('open', 'high', 'low', 'close', 'adj_close', 'volume'))"""

ADJ_CLOSE_FALLBACK_SQL = f"SELECT file_id, line_no, close, adj_close, adj_from_close AS from_close FROM ({LANDED_BARS_SQL})"

PROJECT_RAW_SQL = f"SELECT date, ticker, open, high, low, close, adj_close, volume FROM ({LANDED_BARS_SQL})"

UNION_SOURCES_SQL = f"""SELECT date, ticker, open::DOUBLE AS open, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close,
  adj_close::DOUBLE AS adj_close, volume::DOUBLE AS volume, 'stored' AS origin FROM stored_prices
UNION ALL
SELECT date, ticker, open, high, low, close, adj_close, volume, 'landed' AS origin FROM ({LANDED_BARS_SQL})"""

FILTER_TICKERS_SQL = f"""SELECT * FROM ({SCAN_PRICES_SQL})
WHERE ticker IN (SELECT ticker FROM listings WHERE universe = {S.lit(UNIVERSE)} OR is_index)"""

LOOKBACK_RANGE_SQL = f"""SELECT * FROM ({SCAN_PRICES_SQL})
WHERE date >= DATE '{RUN_DATE.isoformat()}' - INTERVAL 60 DAY AND date <= DATE '{RUN_DATE.isoformat()}'"""

BACKFILL_RANGE_SQL = f"""SELECT * FROM ({SCAN_PRICES_SQL})
WHERE date >= DATE '{BACKFILL_START}' AND date < DATE '{BACKFILL_END}'"""

LATEST_DELIVERY_SQL = f"""SELECT date, ticker, open, high, low, close, adj_close, volume, file_id, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY date, ticker)::BIGINT AS deliveries
  FROM ({LANDED_BARS_SQL}) WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY delivered_at DESC, file_id DESC, line_no DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
    adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1)"""

BAR_REVISIONS_SQL = f"""SELECT date, ticker, count(DISTINCT close)::BIGINT AS distinct_closes,
  arg_min(close, (delivered_at, file_id, line_no, close)) AS first_close,
  arg_max(close, (delivered_at, file_id, line_no, close)) AS last_close, count(*)::BIGINT AS deliveries
FROM ({LANDED_BARS_SQL}) WHERE date IS NOT NULL AND close IS NOT NULL
GROUP BY date, ticker HAVING count(DISTINCT close) > 1"""

DUPLICATE_LANDINGS_SQL = """SELECT file_id, line_no, cells, count(*)::BIGINT AS copies
FROM vendor_rows GROUP BY file_id, ticker, line_no, cells HAVING count(*) > 1"""

LATE_DELIVERIES_SQL = """SELECT f.file_id, f.run_id, f.ticker,
  floor(epoch_us(f.delivered_at - r.started_at) / 1000000)::BIGINT AS delay_seconds
FROM landed_files f JOIN run_requests r USING (run_id)
WHERE r.started_at IS NOT NULL AND epoch_us(f.delivered_at - r.started_at) > 3600000000"""

STORAGE_OVERFLOW_CHECK_SQL = f"""SELECT price_overflow, volume_overflow, price_overflow + volume_overflow = 0 AS ok FROM (SELECT
  count(*) FILTER (WHERE greatest(abs(open), abs(high), abs(low), abs(close), abs(adj_close)) >= 1e27
    OR abs({S.round4('open')}) >= 1e8 OR abs({S.round4('high')}) >= 1e8 OR abs({S.round4('low')}) >= 1e8
    OR abs({S.round4('close')}) >= 1e8 OR abs({S.round4('adj_close')}) >= 1e8)::BIGINT AS price_overflow,
  count(*) FILTER (WHERE round(volume) >= 9.223372036854775808e18 OR round(volume) < -9.223372036854775808e18)::BIGINT AS volume_overflow
FROM ({SCAN_PRICES_SQL}))"""

ENFORCE_CONSTRAINTS_SQL = f"""SELECT null_date, null_ticker, long_ticker, duplicate_keys,
  (null_date + null_ticker + long_ticker + duplicate_keys) = 0 AS ok
FROM (SELECT count(*) FILTER (WHERE date IS NULL)::BIGINT AS null_date,
             count(*) FILTER (WHERE ticker IS NULL)::BIGINT AS null_ticker,
             count(*) FILTER (WHERE length(ticker) > 20)::BIGINT AS long_ticker,
             (count(*) - count(DISTINCT (date, ticker)))::BIGINT AS duplicate_keys
      FROM ({SCAN_PRICES_SQL}))"""

QUARANTINE_BAD_ROWS_SQL = f"""SELECT file_id, line_no, CASE
  WHEN date IS NULL THEN 'null_date' WHEN ticker IS NULL THEN 'null_ticker' WHEN close IS NULL THEN 'null_close'
  WHEN close < 0 THEN 'negative_close' WHEN volume < 0 THEN 'negative_volume' END AS reason
FROM ({SCAN_PRICES_SQL})
WHERE date IS NULL OR ticker IS NULL OR close IS NULL OR close < 0 OR volume < 0"""
