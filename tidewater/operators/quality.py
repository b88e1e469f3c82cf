"""Data checks that return DataFrames, so results can be stored and asserted on.

Each check is one aggregate pass (partial aggregation before the shuffle), never a
collect of the checked data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.topk import top_k
from tidewater.schemas import struct


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of DataFrames with the same columns, matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (all rows, repeats and nulls included)."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def expectations(spark: SparkSession, expected: Sequence[tuple[str, int | None]]) -> DataFrame:
    """A small ``(table_name, expected)`` DataFrame from a list of expected row counts."""
    return spark.createDataFrame(
        [(n, int(e) if e is not None else None) for n, e in expected],
        "table_name string, expected bigint",
    )


def reconcile_counts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected against actual row counts with a difference and a verdict per table.

    ``actual`` has ``table_name`` and ``row_count``; ``expected`` has ``table_name``
    and ``expected``. The verdict is ``match``, ``mismatch``, ``unexpected``
    (counted but not expected) or ``missing`` (expected but not counted).
    """
    act = actual.select("table_name", F.col("row_count").cast("long").alias("actual"))
    exp = expected.select("table_name", F.col("expected").cast("long").alias("expected"))
    joined = act.join(exp, "table_name", "full_outer")
    verdict = (
        F.when(F.col("actual").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("actual") == F.col("expected"), "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "table_name",
        "actual",
        "expected",
        (F.col("actual") - F.col("expected")).alias("difference"),
        verdict.alias("verdict"),
    )


def null_key_counts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows whose key is null, per table; empty strings are not null."""
    return union_all(
        [
            df.agg(
                F.count_if(F.col(key).isNull()).alias("null_count"),
                F.count(F.lit(1)).alias("row_count"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "null_count",
                "row_count",
            )
            for name, (df, key) in tables.items()
        ]
    )


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Smallest and largest key, distinct non-null keys and total rows, in one pass."""
    return df.agg(
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.countDistinct(key).alias("distinct_keys"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], k: int | None = None, skip_null_keys: bool = False
) -> DataFrame:
    """Keys seen more than once with their ``occurrence_count``, most frequent first.

    Nulls group together unless ``skip_null_keys``. ``k=None`` returns every repeated key.
    """
    cond = F.lit(True)
    if skip_null_keys:
        for c in keys:
            cond = cond & F.col(c).isNotNull()
    counted = (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
        .where(F.col("occurrence_count") > 1)
    )
    return top_k(counted, "occurrence_count", k, tie_break=keys)


def distinct_count(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-null values of ``column`` beside the total row count."""
    return df.agg(
        F.countDistinct(column).alias(name or f"distinct_{column}"),
        F.count(F.lit(1)).alias("total_rows"),
    )


@dataclass(frozen=True)
class Rule:
    """A data-quality rule: a metric computed in one aggregate and a pass condition.

    ``kind`` is ``column_count`` (number of columns, passes when above
    ``threshold``), ``row_count`` (passes when above ``threshold``), ``complete``
    (rows where ``column`` is null, passes when at most ``threshold``) or
    ``no_duplicates`` (rows minus distinct rows, passes when at most ``threshold``).
    """

    name: str
    kind: str
    column: str | None = None
    threshold: int = 0


DEFAULT_ZONE_RULES = (Rule("ColumnCount > 0", "column_count"),)


def observable(rules: Sequence[Rule]) -> dict[str, Column]:
    """The metrics of ``rules`` that can be collected while rows are written, by name.

    Distinct rows cannot, so rules against duplicates have none.
    """
    found = {"rows": F.count(F.lit(1))}
    return found | {f"null_{r.column}": F.count_if(F.col(r.column).isNull()) for r in rules if r.kind == "complete"}


def observed_outcomes(rules: Sequence[Rule], width: int, metrics: Mapping[str, int]) -> list[tuple[str, int, bool]]:
    """(rule, metric, passed) from the number of columns and the metrics of ``observable``."""
    found = []
    for r in rules:
        metric = {"column_count": width, "row_count": metrics["rows"]}.get(r.kind, metrics.get(f"null_{r.column}"))
        found.append((r.name, metric, metric <= r.threshold if r.kind == "complete" else metric > r.threshold))
    return found


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its ``metric`` and whether it ``passed``.

    All metrics come from a single aggregate over ``df``; a rule that needs no data
    (the column count) costs nothing. The outcome is reported, never enforced.
    """
    aggs = {}
    for r in rules:
        if r.kind == "row_count" or r.kind == "no_duplicates":
            aggs["rows"] = F.count(F.lit(1))
        if r.kind == "complete":
            aggs[f"null_{r.column}"] = F.count_if(F.col(r.column).isNull())
        if r.kind == "no_duplicates":
            aggs["distinct_rows"] = F.countDistinct(F.struct(*df.columns))
    metrics = df.agg(*[v.alias(k) for k, v in aggs.items()]) if aggs else None
    width = len(df.columns)
    rows = []
    for r in rules:
        if r.kind == "column_count":
            metric, passed = F.lit(width).cast("long"), F.lit(width > r.threshold)
        elif r.kind == "row_count":
            metric = F.col("rows").cast("long")
            passed = metric > F.lit(r.threshold)
        elif r.kind == "complete":
            metric = F.col(f"null_{r.column}").cast("long")
            passed = metric <= F.lit(r.threshold)
        elif r.kind == "no_duplicates":
            metric = (F.col("rows") - F.col("distinct_rows")).cast("long")
            passed = metric <= F.lit(r.threshold)
        else:
            raise ValueError(f"unknown rule kind {r.kind!r}")
        rows.append(F.struct(F.lit(r.name).alias("rule"), metric.alias("metric"), passed.alias("passed")))
    base = metrics if metrics is not None else df.sparkSession.range(1)
    return base.select(F.explode(F.array(*rows)).alias("r")).select("r.rule", "r.metric", "r.passed")


def describe_columns(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table in ``database``: name, position from 1, type and nullability.

    Reads only catalog metadata (one schema per table), never table data.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.tableType == "TEMPORARY" or t.isTemporary:
            continue
        schema = spark.table(f"{database}.{t.name}").schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((t.name, pos, field.name, field.dataType.simpleString(), field.nullable))
    out_schema = struct(
        "table_name string, position int, column_name string, data_type string, nullable boolean"
    )
    return spark.createDataFrame(rows, out_schema).orderBy("table_name", "position")
