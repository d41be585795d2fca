"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines are hashed. A window that occurs more than once in the corpus stays at its first
place, the smallest document and position; at later places the lines it covers are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import let, stored

WINDOW = 3


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def line_windows(docs: DataFrame, text: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per window: ``doc_id``, ``line`` (from 0) and ``hash``. Lines are compared without outer blanks."""

    def hashes(lines: Column) -> Column:
        starts = F.when(F.size(lines) >= size, F.sequence(F.lit(0), F.size(lines) - size)).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda i: F.xxhash64(*[lines[i + k] for k in range(size)]))

    trimmed = F.transform(_lines(text), lambda line: F.trim(line))
    return docs.where("doc_id is not null").select("doc_id", F.posexplode(let(trimmed, hashes)).alias("line", "hash"))


def _gaps(lines: Column, starts: Column, size: int) -> Column:
    """The lines that no window covers: ``starts`` are merged into runs, and what lies between runs is kept."""

    def between(s: Column) -> Column:
        last = F.size(s) - 1
        heads = F.filter(s, lambda x, i: (i == 0) | (x - F.get(s, i - 1) > size))
        tails = F.filter(s, lambda x, i: (i == last) | (F.get(s, i + 1) - x > size))
        return F.struct(heads.alias("heads"), tails.alias("tails"))

    def kept(runs: Column) -> Column:
        count = F.size(runs["heads"])

        def piece(i: Column) -> Column:
            begin = F.when(i == 0, 0).otherwise(F.get(runs["tails"], i - 1) + size)
            end = F.when(i == count, F.size(lines)).otherwise(F.get(runs["heads"], i))
            return F.slice(lines, begin + 1, end - begin)

        return F.flatten(F.transform(F.sequence(F.lit(0), count), piece))

    return let(let(F.sort_array(starts), between), kept)


def dedup_lines(docs: DataFrame, text: str = "text", size: int = WINDOW) -> DataFrame:
    """Replace each text by its remaining lines and add ``n_lines`` and ``n_removed``.

    Texts of fewer than three lines have no window and never change. Rows without ``doc_id`` have no place in the
    order, so they neither change nor cause removals. Rows that repeat a ``doc_id`` with the same text share
    their places and are treated alike. A NULL text stays NULL. A document may lose all of its lines; its text is
    then empty.
    """
    # Both joins shuffle at every size: what is broadcast on little data would have to be shuffled on much.
    windows = line_windows(docs, text, size)
    place = F.struct("doc_id", "line")
    repeated = stored(
        windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last").select("hash", "first")
    )
    later = windows.join(repeated.hint("merge"), "hash").where(place > F.col("first"))
    covered = stored(later.groupBy("doc_id").agg(F.collect_set("line").alias("_starts")))
    lines = docs.join(covered.hint("merge"), "doc_id", "left").withColumn("_lines", _lines(text))
    left = F.when(F.col("_starts").isNull(), F.col("_lines")).otherwise(_gaps(F.col("_lines"), F.col("_starts"), size))
    return (
        lines.withColumn("_left", left)
        .withColumns({
            text: F.when(F.col("_starts").isNull(), F.col(text)).otherwise(F.array_join("_left", "\n")),
            "n_lines": F.size("_lines").cast("long"),
            "n_removed": (F.size("_lines") - F.size("_left")).cast("long"),
        })
        .select(*docs.columns, *[c for c in ("n_lines", "n_removed") if c not in docs.columns])
    )
