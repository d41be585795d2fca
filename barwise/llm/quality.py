"""Quality rules: word and line statistics per document, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import ascii_lower, let, stored

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A line that more documents of one host contain than this is boilerplate.
DOCUMENTS_PER_LINE = 100
#: A document needs this share of its characters outside boilerplate lines.
LEAST_LEFT = 0.5
_BLANKS = r"[\x20\x09-\x0D]+"
_IN_WORD = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BLANKS), "")


def worded_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_IN_WORD))


def repeated_words(tokens: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more in the text."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))

    def covered(starts: Column) -> Column:
        """Words under windows that begin at the sorted ``starts``, each word once."""
        own = F.transform(starts, lambda p, k: F.least(F.coalesce(F.get(starts, k + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def again(pairs: Column) -> Column:
        def twin(k: Column, pair: Column) -> Column:
            return F.coalesce(F.get(pairs, k)["h"] == pair["h"], F.lit(False))

        both = F.filter(pairs, lambda pair, k: twin(k - 1, pair) | twin(k + 1, pair))
        return let(F.sort_array(F.transform(both, lambda pair: pair["i"])), covered)

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(pairs, again))

    return F.when(F.size(tokens) <= size, 0).otherwise(let(hashes(tokens), count)).cast("long")


def document_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, all 0 for a NULL text."""
    body = F.coalesce(F.col(text), F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )

    def surplus(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    return docs.withColumns({
        "_words": let(words(body), of_words),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(worded_lines(body), surplus),
    }).withColumns({name: F.col(f"_words.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}).drop("_words")


def line_key(line: Column, host: str) -> Column:
    """Equal for lines of one host that differ only in case or outer blanks."""
    return F.xxhash64(host, F.trim(ascii_lower(line)))


def boilerplate(docs: DataFrame, host: str, text: str = "text", most: int = DOCUMENTS_PER_LINE) -> DataFrame:
    """Per host, as ``_host_key``: the keys of the lines that more than ``most`` of its documents contain, ``_keys``.

    Rows without a host form one host of their own.
    """
    distinct = F.array_distinct(F.transform(worded_lines(F.col(text)), lambda line: line_key(line, host)))
    keys = docs.select(F.xxhash64(host).alias("_host_key"), F.explode(distinct).alias("key"))
    frequent = keys.groupBy("_host_key", "key").count().where(F.col("count") > most)
    return frequent.groupBy("_host_key").agg(F.collect_set("key").alias("_keys"))


def cut_boilerplate(docs: DataFrame, host: str, text: str = "text", most: int = DOCUMENTS_PER_LINE) -> DataFrame:
    """Add ``left``, the text without boilerplate lines, and ``shared``, how many characters these lines have.

    The lines are looked up by host, a table small enough to be sent to the texts, which then needn't be moved.
    """
    found = stored(boilerplate(docs, host, text, most))

    def cut(lines: Column) -> Column:
        gone = F.filter(lines, lambda x: x["gone"])
        return F.struct(
            F.array_join(F.transform(F.filter(lines, lambda x: ~x["gone"]), lambda x: x["line"]), "\n").alias("left"),
            F.aggregate(gone, F.lit(0), lambda n, x: n + F.length(x["line"])).cast("long").alias("shared"),
        )

    marked = F.transform(F.split(text, "\n"), lambda line: F.struct(
        line.alias("line"), F.array_contains("_keys", line_key(line, host)).alias("gone")))
    whole = F.struct(F.col(text).alias("left"), F.lit(0).cast("long").alias("shared"))
    return (
        docs.withColumn("_host_key", F.xxhash64(host)).join(found, "_host_key", "left")
        .withColumn("_cut", F.when(F.col("_keys").isNull() | F.col(text).isNull(), whole).otherwise(let(marked, cut)))
        .withColumns({"left": F.col("_cut.left"), "shared": F.col("_cut.shared")})
        .drop("_host_key", "_keys", "_cut")
    )


def judge_quality(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, its statistics, ``shared``, ``base_failed``, ``kept`` and ``left``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated windows. ``left`` is the text without
    boilerplate lines. A document that passes is kept if at least half of its characters lie outside such lines. Empty
    and NULL texts fail for want of words. Repeated rows and rows without ``doc_id`` all stay.
    """
    cut = cut_boilerplate(docs.select("doc_id", F.col(host).alias("_host"), F.col(text).alias("_text")), "_host", "_text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    few = F.col("shared") <= (1 - LEAST_LEFT) * F.length(F.coalesce("_text", F.lit("")))
    judged = document_statistics(cut, "_text").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & few)
    statistics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *statistics, "shared", "base_failed", "kept", "left")
