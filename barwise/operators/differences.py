"""Differences between two copies of a keyed table, found through digests.

Each copy is reduced, in one pass and before any shuffle, to a digest per month and ticker. The digests of a month add up to
the month's own. Months whose digests agree are done, then tickers within the others, and only rows of branches that
differ are read again and compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.merge import KEY
from barwise.session import materialize

BRANCH = ["month", "ticker"]
_DIGEST = ["n", "x", "y"]


def _combined(rows: DataFrame, keys: list[str], n: Column, x: Column, y: Column) -> DataFrame:
    """Digests that don't depend on the order of rows: a count and two independent 64-bit hashes."""
    return rows.groupBy(*keys).agg(F.sum(n).alias("n"), F.bit_xor(x).alias("x"), F.bit_xor(y).alias("y"))


def branch_digests(rows: DataFrame, values: list[str]) -> DataFrame:
    """One digest per month and ticker over the keys and ``values`` of its rows; a NULL differs from any value."""
    # Hashing skips NULLs, so where they are is hashed as well.
    present = [F.col(c).isNull() for c in values]
    x, y = (F.xxhash64(F.lit(seed), *KEY, *values, *present) for seed in (1, 2))
    return _combined(rows.withColumn("month", F.trunc("date", "month")), BRANCH, F.lit(1), x, y)


def _unequal(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that one side lacks or that have another digest there."""
    a, b = (side.select(*keys, F.struct(*_DIGEST).alias(name)) for side, name in ((first, "_a"), (second, "_b")))
    return a.join(b, keys, "full").where(~F.col("_a").eqNullSafe(F.col("_b"))).select(*keys)


def table_differences(first: DataFrame, second: DataFrame, values: list[str]) -> DataFrame:
    """Per month and ticker with a difference: ``only_first``, ``only_second`` and ``changed`` keys.

    Both copies have unique keys (``date``, ``ticker``) and ``values`` of equal types. They are read twice, so
    pass stored tables.
    """
    digests = [materialize(branch_digests(side, values)) for side in (first, second)]
    monthly = [_combined(d, ["month"], *map(F.col, _DIGEST)) for d in digests]
    months = [r[0] for r in _unequal(*monthly, ["month"]).collect()]  # bounded by the calendar
    branches = materialize(_unequal(*[d.where(F.col("month").isin(months)) for d in digests], BRANCH))
    span = (min(months), max(months)) if months else (None, None)

    def within(side: DataFrame, name: str) -> DataFrame:
        dated = side.where(F.col("date").between(F.lit(span[0]).cast("date"), F.last_day(F.lit(span[1]).cast("date"))))
        rows = dated.withColumn("month", F.trunc("date", "month")).join(branches, BRANCH, "left_semi")
        return rows.select("month", *KEY, F.struct(*values).alias(name))

    both = within(first, "_a").join(within(second, "_b"), ["month", *KEY], "full")
    counted = both.groupBy("month", "ticker").agg(
        F.count_if(F.col("_b").isNull()).alias("only_first"),
        F.count_if(F.col("_a").isNull()).alias("only_second"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull() & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("changed"),
    )
    return counted.where("only_first + only_second + changed > 0")
