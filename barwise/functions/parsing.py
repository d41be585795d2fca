"""Column expressions that turn vendor text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven bar columns a vendor file may carry, after header normalisation,
# in the order the quality checks name them.
BAR_FIELDS = ["date", "open", "high", "low", "close", "adj_close", "volume"]
# The six numeric bar columns.
NUMERIC_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

# A two-level header written by the vendor as a Python tuple: ('Close', 'ABC.QM').
TWO_LEVEL_HEADER = r"^\(\s*'([^']*)'\s*,\s*'[^']*'\s*\)$"
# A plain decimal literal: optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Positive and negative infinity spellings (matched on lower-cased text).
POS_INFINITY = r"^\+?(inf|infinity)$"
NEG_INFINITY = r"^-(inf|infinity)$"
# Every text that parses as a number, surrounding blanks allowed: a decimal
# literal, NaN, or an optionally signed infinity, in any letter case.
NUMBER_TEXT = (
    r"^\s*([+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"
    r"|[nN][aA][nN]"
    r"|[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"
)
# A calendar date yyyy-MM-dd, alone or followed by 'T' or a space and a time,
# optionally with fractional seconds and a zone offset.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([+-][0-9]{2}:?[0-9]{2}|Z)?)?$"
# Leading or trailing white space.
OUTER_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def flatten_header(h: Column) -> Column:
    """First level of a two-level header; any other header unchanged."""
    return F.when(h.rlike(TWO_LEVEL_HEADER), F.regexp_extract(h, TWO_LEVEL_HEADER, 1)).otherwise(h)


def normalize_header(h: Column) -> Column:
    """Flatten, trim, lower-case and turn each remaining space into '_'."""
    return F.regexp_replace(F.lower(strip_space(flatten_header(h))), " ", "_")


def normalized_headers(headers: Column) -> Column:
    return F.transform(headers, normalize_header)


def parse_number(text: Column) -> Column:
    """Decimal literal, NaN or signed infinity as DOUBLE; any other text is NULL.

    One regular expression decides whether the text is a number at all; the
    built-in cast then reads it (it trims blanks and knows NaN and the
    infinities), so each cell costs a single match.
    """
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become NULL; finite values and NULL pass unchanged."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def is_non_finite(c: Column) -> Column:
    return c.isNotNull() & (F.isnan(c) | (F.abs(c) == float("inf")))


def parse_date(text: Column) -> Column:
    """The calendar date as written; never shifted by a zone offset; malformed gives NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_exact_date(text: Column) -> Column:
    """A run bound typed exactly as yyyy-MM-dd, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
