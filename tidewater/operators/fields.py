"""Column removal, whole-row de-duplication and SQL steps over named inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def drop_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove named columns before publishing; an unknown name is an error, not a no-op."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns {missing}; have {df.columns}")
    return df.drop(*columns)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; nulls compare equal."""
    return df.distinct()


def sql_step(spark: SparkSession, query: str, values: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames, referenced as ``{name}``, and named ``values``, as ``:name``.

    The frames are bound for this statement only, so no temporary view names leak
    into the session. A value is never read as SQL, whatever it holds.
    """
    return spark.sql(query, args=dict(values or {}), **frames)
