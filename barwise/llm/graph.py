"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets, computed without moving them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """From links ``a``-``b``, one row ``node``, ``component`` per linked node; the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows. Every component shrinks to a star in a number of steps that grows with the
    logarithm of its size. A node with very many links is only ever a partly aggregated minimum or the many side
    of a join. The minima are stored first, so that adaptive execution is free to split that join. No side is broadcast:
    ids take many times the memory of their compressed files, by which the planner would judge them. Links with a NULL
    end and links from a node to itself are ignored.
    """
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("low")))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = materialize(large.distinct())
        least = materialize(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(least.hint("merge"), "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.union(least).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b")).distinct()
