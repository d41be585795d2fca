"""A training corpus in five steps: raw documents in, packed token sequences out.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read back as the
next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import decontaminate, line_dedup, packing, simhash, toxicity
from barwise.llm.text import stored, table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model fitted to ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, table(spark, data_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of three lines or more that appear earlier; drop documents of which nothing is left."""
    done = line_dedup.dedup_lines(docs.drop("n_lines", "n_removed"))
    left = done.where("n_removed < n_lines").withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs).select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate.drop_leaked(docs, table(spark, data_dir, "benchmark")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and place it in sequences of 2048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
