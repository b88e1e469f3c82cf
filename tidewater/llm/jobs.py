"""Corpus-preparation queries over stored tables: ``(spark, root) -> DataFrame``.

``root`` is a folder with the Parquet tables ``documents`` (doc_id, text, lang, ...),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    contamination,
    language_model,
    lines,
    passages,
    pieces,
    quality_rules,
    secrets,
    shards,
    simhash,
    token_counts,
    toxicity,
)
from tidewater.llm.texts import read_documents
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_parquet_table


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts per kind and the place of each finding."""
    return secrets.secret_report(secrets.find_secrets(read_documents(spark, root)))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    return pieces.round_trip(read_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, so that they can be kept out of training."""
    return contamination.contained_items(
        read_documents(spark, root), read_parquet_table(spark, root, "benchmark")
    )


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents into shards of at most 64 MB of text; the shard of each, as stored."""
    stored = shards.write_shards(read_documents(spark, root), fresh_dir(spark, "corpus-shards"))
    return stored.select("doc_id", "shard", "n_bytes", "shard_bytes")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprints of three-word shingles."""
    found = simhash.near_duplicates(read_documents(spark, root))
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps when lines stay only in the first document that holds them."""
    docs = read_documents(spark, root).select("doc_id", "text")
    kept = lines.apply_keep_bitmaps(docs, lines.keep_bitmaps(docs))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def recurring_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps when passages of 35 or more recurring words are removed."""
    kept = passages.remove_recurring(read_documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document, and whether it exceeds 512."""
    return token_counts.count_tokens(read_documents(spark, root))


def perplexity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Documents judged by a language model of those labelled good and not toxic."""
    labels = read_parquet_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return language_model.classify(read_documents(spark, root), labels)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether the quality rules keep it."""
    return quality_rules.quality_report(read_documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, learned without the quarter of documents that is held out for judging it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_parquet_table(spark, root, "labels").where(~held_out)
    scored = toxicity.toxicity(read_documents(spark, root), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
