"""Catalog tables: namespaces, guarded inserts and physical layouts.

Tables are external (``path`` given), so dropping a table never deletes files
that another run may still read; each run writes into a folder of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def ensure_namespace(spark: SparkSession, database: str) -> None:
    """Create ``database`` if missing, located in the shared folder."""
    location = f"{shared_dir(spark)}/tidewater/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def reset_tables(spark: SparkSession, database: str, tables: Sequence[str]) -> None:
    """Create the namespace if needed and drop the named tables; safe to repeat."""
    ensure_namespace(spark, database)
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{t}")


def guard_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the write when a ``NOT NULL`` column holds a null, instead of storing it.

    Parquet tables do not enforce ``NOT NULL``; the check runs inside the writing
    tasks, so it costs no extra pass over the data.
    """
    out = df
    for c in columns:
        out = out.withColumn(
            c,
            F.when(
                F.col(c).isNull(), F.raise_error(F.lit(f"null in NOT NULL column {table}.{c}"))
            ).otherwise(F.col(c)),
        )
    return out


def insert_select(df: DataFrame, table: str, not_null: Sequence[str] = ()) -> None:
    """Append a query result to an existing table, cast to its column types and order."""
    target = df.sparkSession.table(table).schema
    shaped = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    guard_not_null(shaped, not_null, table).write.insertInto(table)


def write_with_layout(
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    style: str = "key",
    key: str | Sequence[str] | None = None,
    sort_by: Sequence[str] = (),
    buckets: int | None = None,
    mode: str = "overwrite",
    prepartitioned: bool = False,
) -> DataFrame:
    """Store ``df`` as a catalog table spread by key, replicated or evenly, sorted within files.

    * ``key``: hash-bucketed on ``key`` and sorted, so later joins and aggregates on
      the key can skip the shuffle and min/max statistics prune sorted files;
    * ``all``: a small table meant to be broadcast, written as range-sorted files
      (``buckets`` of them, by default as many as its size asks for);
    * ``even``: spread evenly; with ``buckets`` round-robin over that many files,
      otherwise the input's own (already even, file-split) partitions are kept and
      no shuffle is added.

    With ``mode='overwrite'`` the new version is written under a name of its own and takes
    the table's name when it is complete. So a failed write leaves the old version, and a
    new version may be computed from the one it replaces, whose files stay where they are
    (callers write each version to a new ``path``). Returns the stored table.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{database}.{table}"
    ensure_namespace(spark, database)
    target = f"{name}_next" if mode == "overwrite" else name
    if mode == "overwrite":
        spark.sql(f"DROP TABLE IF EXISTS {target}")
    if style == "key":
        if key is None:
            raise ValueError("style='key' needs a key column")
        keys = [key] if isinstance(key, str) else list(key)
        laid = df if prepartitioned else df.repartition(n, *keys)
        writer = (
            laid.write.mode(mode)
            .bucketBy(n, *keys)
            .sortBy(*(sort_by or keys))
        )
    elif style == "all":
        files = [buckets] if buckets else []
        laid = df.repartitionByRange(*files, *sort_by) if sort_by else df.hint("rebalance", *files)
        writer = (laid.sortWithinPartitions(*sort_by) if sort_by else laid).write.mode(mode)
    elif style == "even":
        laid = df.repartition(buckets) if buckets else df
        writer = (laid.sortWithinPartitions(*sort_by) if sort_by else laid).write.mode(mode)
    else:
        raise ValueError(f"unknown layout style {style!r}")
    writer.format("parquet").option("path", path).saveAsTable(target)
    if target != name:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {target} RENAME TO {name}")
    return spark.table(name)
