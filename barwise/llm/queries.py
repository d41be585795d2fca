"""The corpus operators applied with production parameters to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import (
    alignment,
    decontaminate,
    embedding_dedup,
    licenses,
    line_dedup,
    packing,
    quality,
    secrets,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
    vector_codes,
)
from barwise.llm.text import table

#: Hosts with paths that are listed by hand; the longest rule that fits comes first.
HOST_RULES = (
    url_filter.host_rule("example.net", "/en/", "allow"),
    url_filter.host_rule("example.com", "/de/", "block"),
    url_filter.host_rule("org", "/fr/", "allow"),
    url_filter.host_rule("net", "/", "block"),
)
#: Patterns of link farms and pill shops, for URLs that no host rule fits.
SPAM_PATTERNS = tuple(
    url_filter.UrlRule(glob, "block")
    for glob in ("*.spam-*.**", "*.cheap-*.**", "**casino**", "**-pills.**", "**/viagra**")
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, HOST_RULES + SPAM_PATTERNS).select("page_id", "host", "path", "rule", "verdict")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are linked by at most 4 differing bits."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and tokens in every document, with a digest of where they are."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["order"] < len(secrets.BASE_RULES))
    return found.select(
        "doc_id",
        *[of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in secrets.BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out of the fit to measure it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.fit_toxicity(docs, labels).add_score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in a training sequence of at most 2048 tokens, with a checksum of its token ids."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark item that a document contains, slightly edited ones included."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the licences stated in every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its words and repeats, and cut lines common in its source, with a digest of what is left."""
    judged = quality.judge_quality(table(spark, data_dir, "documents"))
    return judged.withColumn("left_sha256", F.sha2("left", 256)).drop("left")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of three lines or more that an earlier document or place already has."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte string that an earlier document has, with a digest of what remains."""
    done = substring_dedup.dedup_substrings(table(spark, data_dir, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers over every document, with a digest of the groups."""
    aligned = alignment.align_tokenizers(table(spark, data_dir, "documents"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group all vectors with a cosine of 0.9 or more, and keep one of each group."""
    return embedding_dedup.near_vectors(table(spark, data_dir, "embeddings"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every vector to four bytes, with the error by vector and by label."""
    codes, books = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.lit(books.text()), 256)
    return vector_codes.with_label_error(codes).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256")
    )
