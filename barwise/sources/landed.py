"""Landed vendor files: header analysis and the normalised bar scan.

A landed file is one row of ``landed_files`` (its headers in file order and a
delivery status) plus its data lines in ``vendor_rows`` (one text cell per
header, by position). Header layouts vary between vendors and releases, so
the scan resolves, once per file, at which position each bar column sits and
then extracts and parses cells with built-in expressions only.

Lines meet the header summary of their file in a shuffle on ``file_id``, at
every size: the summary grows with the number of files, so no machine has to
hold it whole. Only the summary is put into a hash table, and the lines are
never sorted. ``file_id`` spreads evenly, so a ticker that holds a large share
of all lines does not skew this join. For the way there the cells of a line
are joined into one text, which takes less room than an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.parsing import (
    BAR_FIELDS,
    NUMERIC_FIELDS,
    finite_or_null,
    flatten_header,
    is_non_finite,
    normalize_header,
    normalized_headers,
    parse_date,
    parse_number,
)

# Columns of a normalised bar, in their fixed order.
BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]
SCAN_COLUMNS = ["file_id", "line_no", *BAR_COLUMNS]
_SEPARATOR = "|"


def header_positions(files: DataFrame) -> DataFrame:
    """One row per header of each file: file_id, 1-based position, header as written."""
    return files.select("file_id", F.posexplode("headers").alias("pos", "raw")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"), "raw"
    )


def flatten_headers(files: DataFrame) -> DataFrame:
    """Two-level headers reduced to their first level, one row per header."""
    return header_positions(files).select("file_id", "position", flatten_header(F.col("raw")).alias("header"))


def normalize_headers(files: DataFrame) -> DataFrame:
    """Normalised header names, one row per header, flagged when they name a bar column."""
    names = header_positions(files).select("file_id", "position", normalize_header(F.col("raw")).alias("name"))
    return names.withColumn("known", F.col("name").isin(BAR_FIELDS))


def file_layouts(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per file: normalised names and the 1-based cell position of each bar column (0 if absent), and the columns ``keep``."""
    named = files.withColumn("names", normalized_headers(F.col("headers")))
    return named.select(
        "file_id", "run_id", "ticker", "delivered_at", "status", "names", *keep,
        *[F.array_position("names", f).cast("int").alias(f"pos_{f}") for f in BAR_FIELDS],
    )


def missing_columns(files: DataFrame) -> DataFrame:
    """Per file, the bar columns (adj_close aside, it falls back to close) absent from its headers."""
    wanted = [f for f in BAR_FIELDS if f != "adj_close"]
    names = normalized_headers(F.col("headers"))
    lacking = F.filter(F.array(*[F.lit(f) for f in wanted]), lambda f: ~F.array_contains(names, f))
    return files.select("file_id", lacking.alias("missing"))


def first_missing_column(files: DataFrame) -> DataFrame:
    """Per 'ok' file, the first required bar column its headers lack, NULL when complete."""
    names = normalized_headers(F.col("headers"))
    lacking = F.filter(F.array(*[F.lit(f) for f in BAR_FIELDS]), lambda f: ~F.array_contains(names, f))
    return files.where(F.col("status") == "ok").select("file_id", F.get(lacking, 0).alias("first_missing"))


def _cell(pos_col: str):
    """Cell text at a resolved 1-based position; NULL when the file lacks the column."""
    return F.when(F.col(pos_col) > 0, F.get(F.col("cells"), F.col(pos_col) - 1))


def with_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Vendor lines with the columns of their file's row in ``files``; lines without one are left out."""
    # A missing cell or one with the separator can't be told apart in a joined text; such lines travel as they are.
    joins = (F.size("cells") > 0) & ~F.exists("cells", lambda c: c.isNull() | c.contains(_SEPARATOR))
    packed = rows.withColumns({
        "_text": F.when(joins, F.array_join("cells", _SEPARATOR)), "cells": F.when(joins, F.lit(None)).otherwise(F.col("cells")),
    })
    cells = F.coalesce("cells", F.split("_text", rf"\{_SEPARATOR}"))
    return packed.join(files.hint("shuffle_hash"), "file_id").withColumn("cells", cells).drop("_text")


def _ok_lines(files: DataFrame, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    layouts = file_layouts(files.where(F.col("status") == "ok"), keep).drop("status", "names")
    return with_files(rows.select("file_id", "line_no", "cells"), layouts)


def within_file_range(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Narrow ``rows`` to the file_id range of ``files`` with a literal range filter.

    A semi join alone cannot prune a scan, but a literal range on file_id is
    pushed into the Parquet reader, which skips every row group whose
    file_id statistics fall outside it. Files land in file_id order, so the
    lines of one day's files sit in a few row groups. The later join to
    ``files`` keeps the result exact; the range costs one tiny aggregation.
    """
    bounds = files.agg(F.min("file_id").alias("lo"), F.max("file_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return rows.where(F.lit(False))
    return rows.where(F.col("file_id").between(bounds["lo"], bounds["hi"]))


def landed_bars(files: DataFrame, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line of an 'ok' file as a typed bar, with its file's delivery metadata and the columns ``keep`` of ``files``.

    Columns: file_id, line_no, date, ticker, open, high, low, close, adj_close,
    volume, run_id, delivered_at, adj_from_close. 'empty' and 'error' files
    contribute nothing; repeated and doubly landed lines are kept.
    """
    joined = _ok_lines(files, rows, keep)
    # Parse every cell once; a second projection cleans the parsed columns, so the
    # (costly) parse is not repeated inside the NaN and infinity tests.
    parsed = joined.select(
        "file_id", "line_no", "ticker", "run_id", "delivered_at", *keep,
        (F.col("pos_adj_close") == 0).alias("adj_from_close"),
        parse_date(_cell("pos_date")).alias("date"),
        *[parse_number(_cell(f"pos_{f}")).alias(f"_n_{f}") for f in NUMERIC_FIELDS],
    )
    clean = parsed.select(
        "*", *[finite_or_null(F.col(f"_n_{f}")).alias(f) for f in NUMERIC_FIELDS if f != "adj_close"]
    )
    adj = F.when(F.col("adj_from_close"), F.col("close")).otherwise(finite_or_null(F.col("_n_adj_close")))
    return clean.select(
        "file_id", "line_no", "date", "ticker", "open", "high", "low", "close", adj.alias("adj_close"),
        "volume", "run_id", "delivered_at", "adj_from_close", *keep,
    )


def _file_months(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per 'ok' file and month, the days of its dated lines, one bit each. Lines are summed up before anything moves."""
    # Where the date stands is known only from the file's headers, so every cell that may be one is looked at.
    maybe = F.transform("cells", lambda text, i: F.when(F.substring(text, 5, 1) == "-", F.struct((i + 1).alias("position"), text.alias("text"))))
    dates = rows.select("file_id", F.inline(F.array_compact(maybe))).select("file_id", "position", parse_date(F.col("text")).alias("date"))
    months = dates.where(F.col("date").isNotNull()).groupBy("file_id", "position", F.trunc("date", "month").alias("month")).agg(
        F.bit_or(F.expr("shiftleft(1, dayofmonth(date) - 1)")).alias("days")
    )
    layouts = file_layouts(files.where(F.col("status") == "ok")).select("file_id", "ticker", "delivered_at", "pos_date")
    return months.join(layouts.hint("shuffle_hash"), "file_id").where("position = pos_date").drop("position", "pos_date")


def current_bars(files: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``landed_bars`` of each day and ticker from the file delivered last (then larger file_id), undated ones left out.

    Most lines repeat a day that a later file has again. Which file counts is settled between files, by the days that each
    has in a month, so the bars of the others are dropped where they are parsed and only current ones have to be compared.
    """
    later_first = Window.partitionBy("ticker", "month").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    later = F.coalesce(F.bit_or("days").over(later_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    current = _file_months(files, rows).withColumn("days", F.col("days").bitwiseAND(F.bitwise_not(later))).where("days != 0")
    dates = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(30)), lambda i: F.getbit("days", i) == 1), lambda i: F.date_add("month", i)
    )
    per_file = current.groupBy("file_id").agg(F.flatten(F.collect_list(dates)).alias("_current"))
    bars = landed_bars(files.join(per_file.hint("shuffle_hash"), "file_id"), rows, ["_current"])
    return bars.where(F.array_contains("_current", F.col("date"))).drop("_current")


def scan_prices(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Normalised daily bars, one per line of an 'ok' landed file, whatever its header layout."""
    return landed_bars(files, rows).select(*SCAN_COLUMNS)


def tag_ticker(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Each line of an 'ok' file labelled with the symbol requested for that file."""
    ok = files.where(F.col("status") == "ok").select("file_id", "ticker")
    return rows.select("file_id", "line_no").join(ok, "file_id").select("file_id", "line_no", "ticker")


def cell_texts(files: DataFrame, rows: DataFrame, fields: list[str]) -> DataFrame:
    """Every non-NULL cell text under one of ``fields``, with the field name, from any landed file."""
    layouts = file_layouts(files).select("file_id", "names")
    lines = with_files(rows.select("file_id", "cells"), layouts)
    cells = F.transform("cells", lambda text, i: F.struct(F.get(F.col("names"), i).alias("field"), text.alias("text")))
    wanted = F.filter(cells, lambda cell: cell["field"].isin(fields) & cell["text"].isNotNull())
    return lines.select(F.inline(wanted))


def source_coverage(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per landed file: status, the bars it contributes and the dates they span."""
    bars = landed_bars(files, rows).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return (
        files.select("file_id", "run_id", "ticker", "status")
        .join(bars, "file_id", "left")
        .select(
            "file_id", "run_id", "ticker", "status",
            F.coalesce("bars", F.lit(0)).cast("long").alias("bars"), "first_date", "last_date",
        )
    )


def non_finite_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per numeric bar column: cells parsed as NaN or infinite, and NULLs left after cleaning."""
    joined = _ok_lines(files, rows).select("pos_adj_close", *[parse_number(_cell(f"pos_{f}")).alias(f) for f in NUMERIC_FIELDS])
    parsed = {f: F.col(f) for f in NUMERIC_FIELDS}
    parsed["adj_close"] = F.when(F.col("pos_adj_close") == 0, parsed["close"]).otherwise(parsed["adj_close"])
    aggs = []
    for f in NUMERIC_FIELDS:
        aggs.append(F.sum(F.when(is_non_finite(parsed[f]), 1).otherwise(0)).alias(f"nf_{f}"))
        aggs.append(F.sum(F.when(finite_or_null(parsed[f]).isNull(), 1).otherwise(0)).alias(f"null_{f}"))
    counts = joined.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("column"), F.col(f"nf_{f}").alias("non_finite"), F.col(f"null_{f}").alias("nulls_after"))
        for f in NUMERIC_FIELDS
    ])).alias("_s")
    return counts.select(stacked).select(
        "_s.column",
        F.coalesce("_s.non_finite", F.lit(0)).cast("long").alias("non_finite"),
        F.coalesce("_s.nulls_after", F.lit(0)).cast("long").alias("nulls_after"),
    )
