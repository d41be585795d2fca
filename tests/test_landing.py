"""Landed-file jobs against their DuckDB reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from barwise.plans import landing
from oracle import check

CASES = {
    "scan_prices": (landing.scan_prices, landing.SCAN_PRICES_SQL),
    "tag_ticker": (landing.tag_ticker, landing.TAG_TICKER_SQL),
    "flatten_headers": (landing.flatten_headers, landing.FLATTEN_HEADERS_SQL),
    "normalize_headers": (landing.normalize_headers, landing.NORMALIZE_HEADERS_SQL),
    "fill_missing_columns": (landing.fill_missing_columns, landing.FILL_MISSING_COLUMNS_SQL),
    "dq_required_columns": (landing.dq_required_columns, landing.DQ_REQUIRED_COLUMNS_SQL),
    "source_coverage": (landing.source_coverage, landing.SOURCE_COVERAGE_SQL),
    "normalize_date": (landing.normalize_date, landing.NORMALIZE_DATE_SQL),
    "coerce_numeric": (landing.coerce_numeric, landing.COERCE_NUMERIC_SQL),
    "nan_to_null": (landing.nan_to_null, landing.NAN_TO_NULL_SQL),
    "adj_close_fallback": (landing.adj_close_fallback, landing.ADJ_CLOSE_FALLBACK_SQL),
    "project_raw": (landing.project_raw, landing.PROJECT_RAW_SQL),
    "union_sources": (landing.union_sources, landing.UNION_SOURCES_SQL),
    "filter_tickers": (landing.filter_tickers, landing.FILTER_TICKERS_SQL),
    "lookback_range": (landing.lookback_range, landing.LOOKBACK_RANGE_SQL),
    "backfill_range": (landing.backfill_range, landing.BACKFILL_RANGE_SQL),
    "latest_delivery": (landing.latest_delivery, landing.LATEST_DELIVERY_SQL),
    "bar_revisions": (landing.bar_revisions, landing.BAR_REVISIONS_SQL),
    "duplicate_landings": (landing.duplicate_landings, landing.DUPLICATE_LANDINGS_SQL),
    "late_deliveries": (landing.late_deliveries, landing.LATE_DELIVERIES_SQL),
    "storage_overflow_check": (landing.storage_overflow_check, landing.STORAGE_OVERFLOW_CHECK_SQL),
    "enforce_constraints": (landing.enforce_constraints, landing.ENFORCE_CONSTRAINTS_SQL),
    "quarantine_bad_rows": (landing.quarantine_bad_rows, landing.QUARANTINE_BAD_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    check(job(spark, data_dir), data_dir, sql)
