"""Turn raw documents into training tokens, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on all documents that the one before
it kept; ``run`` writes each result to the shared folder before the next stage reads it.
All stages but the last return the columns of ``documents``. Documents without an id and
repeated rows are rows like any other: the stages drop rows by a number that they store with them.
Null and empty texts have too few words for the first stage. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, lines, pieces, quality_rules, simhash
from tidewater.llm.texts import keyed, read_documents, send_package, staged
from tidewater.sources.tables import read_parquet_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep lines that several documents share only in the first of them."""
    send_package(spark)
    kept = lines.apply_keep_bitmaps(docs, lines.keep_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first stored document of each group of near duplicates."""
    send_package(spark)
    rows, key = keyed(docs, "numbered-documents")
    repeats = simhash.near_duplicates(rows, key).where(F.col(key) != F.col("component_id")).select(key)
    return rows.join(staged(repeats, "near-duplicates"), key, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows, key = keyed(docs, "numbered-documents")
    found = contamination.contained_items(rows, read_parquet_table(spark, root, "benchmark"), key)
    leaks = staged(found.select(key).distinct(), "contaminated")
    return rows.join(leaks, key, "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, checked by decoding them."""
    send_package(spark)
    return pieces.round_trip(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training tokens of the documents in ``root`` that pass all stages."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
