"""Scans of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet``; filters and projections reach the Parquet reader."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Scan a catalog table by name, with the schema the catalog holds for it."""
    return spark.table(f"{database}.{name}")
