"""Stored types of the warehouse tables, rounding to them, and key ids.

Values reach the tables rounded first to 10 places (which removes summation
noise on ties) and then half away from zero to 4 places. A value that does
not fit its stored type fails the job; it is never turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_PRECISION = 12  # DECIMAL(12,4) for prices, close and moving averages
RATIO_PRECISION = 8  # DECIMAL(8,4) for RSI, return and volatility
SCALE = 4

# Raw table: value columns and their decimal precision (volume is BIGINT).
RAW_PRICE_COLUMNS = {"open": 12, "high": 12, "low": 12, "close": 12, "adj_close": 12}
# Mart table: value columns and their decimal precision.
MART_VALUE_COLUMNS = {"close": 12, "ma7": 12, "ma30": 12, "rsi14": 8, "daily_return": 8, "volatility": 8}

_LARGEST_SAFE = 1e27  # beyond this a DECIMAL(38,10) cast itself would overflow
_TWO_POW_63 = 9.223372036854775808e18


def rounded_4(c: Column) -> Column:
    """Round a DOUBLE to 10 places, then half away from zero to 4, as DECIMAL(38,4)."""
    return F.when(F.abs(c) < _LARGEST_SAFE, c.cast("decimal(38,10)").cast("decimal(38,4)"))


def rounded_4_or_fail(c: Column, name: str) -> Column:
    """As ``rounded_4``, but a value too large to round fails the job instead of becoming NULL."""
    too_large = F.raise_error(F.lit(f"value of {name} is too large to round"))
    return F.when(F.abs(c) >= _LARGEST_SAFE, too_large).otherwise(rounded_4(c))


def decimal_overflows(c: Column, precision: int) -> Column:
    """True when a non-NULL value does not fit DECIMAL(precision,4) after rounding."""
    bound = 10 ** (precision - SCALE)
    big = F.abs(c) >= _LARGEST_SAFE
    return c.isNotNull() & (big | (F.abs(rounded_4(c)) >= F.lit(bound)))


def quantize(c: Column, precision: int, name: str) -> Column:
    """Round to DECIMAL(precision,4); raise rather than lose a value that does not fit."""
    message = F.lit(f"value of {name} does not fit decimal({precision},4)")
    return (
        F.when(decimal_overflows(c, precision), F.raise_error(message))
        .otherwise(rounded_4(c).cast(f"decimal({precision},4)"))
    )


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO text, independent of any time zone setting."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def rounded_whole(c: Column) -> Column:
    return F.round(c, 0)


def long_overflows(c: Column) -> Column:
    r = rounded_whole(c)
    return c.isNotNull() & (F.isnan(c) | (r >= F.lit(_TWO_POW_63)) | (r < F.lit(-_TWO_POW_63)))


def quantize_volume(c: Column, name: str = "volume") -> Column:
    message = F.lit(f"value of {name} does not fit bigint")
    return F.when(long_overflows(c), F.raise_error(message)).otherwise(rounded_whole(c).cast("long"))


_LARGEST_ID = (1 << 63) - 1


def key_id(date: Column, ticker: Column) -> Column:
    """Id for a new (date, ticker) key that depends on the key alone, for any date.

    It is a 63-bit hash of the key, and its bitwise complement makes every such id negative, so it can never meet
    a serial id, which is positive. The writers check that ids stay unique before they commit.
    """
    return F.bitwise_not(F.xxhash64(date, ticker).bitwiseAND(F.lit(_LARGEST_ID)))
