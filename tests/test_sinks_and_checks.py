"""Sinks (zones, layouts, guarded inserts) and data checks that must catch planted defects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tidewater.operators import drop_fields, quality, sql_step
from tidewater.operators.quality import Rule
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import insert_select, reset_tables, write_with_layout


def test_bucketed_layout_prunes_buckets_on_key_filter(spark):
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        df = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
        reset_tables(spark, "layout_tests", ["t"])
        t = write_with_layout(df, "layout_tests", "t", fresh_dir(spark, "layout"), style="key", key="k", buckets=8)
        plan = t.where(F.col("k") == 5)._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 8" in plan
        assert rows(t.where(F.col("k") == 5)) == [(5, 5)]
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_insert_select_rejects_null_in_not_null_column(spark):
    reset_tables(spark, "insert_tests", ["t"])
    write_with_layout(spark.createDataFrame([], "id long, name string"), "insert_tests", "t",
                      fresh_dir(spark, "insert"), style="even", buckets=1)
    insert_select(spark.createDataFrame([("x", 1)], "name string, id long"), "insert_tests.t", not_null=["id"])
    assert rows(spark.table("insert_tests.t")) == [(1, "x")]
    with pytest.raises(Exception, match="NOT NULL"):
        insert_select(spark.createDataFrame([("y", None)], "name string, id long"), "insert_tests.t", not_null=["id"])


def test_checks_find_planted_defects(spark):
    # A made-up table with a null key, a repeated key and a repeated row.
    df = spark.createDataFrame(
        [("k1", "a"), ("k1", "a"), ("k2", "b"), (None, "c")], "key string, value string"
    )
    assert rows(quality.null_key_counts({"t": (df, "key")})) == [("t", "key", 1, 4)]
    assert rows(quality.duplicate_keys(df, ["key"])) == [("k1", 2)]
    assert rows(quality.key_profile(df, "key")) == [("k1", "k2", 2, 4)]
    outcome = dict(
        (r["rule"], (r["metric"], r["passed"]))
        for r in quality.evaluate_rules(
            df,
            [Rule("cols", "column_count"), Rule("rows", "row_count"), Rule("key complete", "complete", column="key"),
             Rule("no dups", "no_duplicates")],
        ).collect()
    )
    assert outcome == {"cols": (2, True), "rows": (4, True), "key complete": (1, False), "no dups": (1, False)}
    actual = quality.table_row_counts({"t": df, "u": df.limit(1)})
    expected = quality.expectations(spark, [("t", 4), ("u", 2), ("v", 9)])
    verdicts = {r["table_name"]: r["verdict"] for r in quality.reconcile_counts(actual, expected).collect()}
    assert verdicts == {"t": "match", "u": "mismatch", "v": "missing"}


def test_drop_fields_and_sql_step(spark):
    df = spark.createDataFrame([(1, "a@x.test", 9.8)], "id long, email string, z double")
    assert drop_fields(df, ["email"]).columns == ["id", "z"]
    with pytest.raises(ValueError):
        drop_fields(df, ["phone"])
    out = sql_step(spark, "SELECT id, z * 2 AS z2 FROM {t} WHERE id = 1", t=df)
    assert rows(out) == [(1, 19.6)]
