"""Results that must not depend on file packing, shared folders, stray text or double rounding."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.values import coerce, rounded_ratio
from tidewater.operators.ids import with_surrogate_key
from tidewater.plans import lake


def test_ids_survive_another_file_packing(spark):
    ids = with_surrogate_key(spark.range(5000).repartition(7), "key")
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    try:
        for parts in ("1", "40"):
            spark.conf.set("spark.sql.files.minPartitionNum", parts)
            assert sorted(r["key"] for r in ids.select("key", "id").collect()) == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if before is None else spark.conf.set("spark.sql.files.minPartitionNum", before)


def test_ratios_round_once(spark):
    rows = [(1004999999, 1000000000, 1.0), (201, 200, 1.01), (-201, 200, -1.01), (1, 0, None), (0, 3, 0.0)]
    df = spark.createDataFrame(rows, "n long, d long, want double").withColumn("got", rounded_ratio("n", "d"))
    assert all(r["got"] == r["want"] for r in df.collect())


def test_numbers_are_decimal_text(spark):
    texts = ["185d", "0x1p3", "NaN", "1.00000000001", "1.61456E+12", " 7 ", "5.0", "9223372036854775807", "", "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(coerce("t", "bigint")).collect()] == [
        None, None, None, None, 1614560000000, 7, 5, 9223372036854775807, None, -3,
    ]
    assert [r[0] for r in df.select(coerce("t", "double")).collect()][:4] == [None, None, None, 1.00000000001]


def test_busy_account_is_spread_over_tasks(spark):
    readings = spark.range(40_000).select(
        F.when(F.col("id") % 10 > 0, "busy").otherwise(F.col("id").cast("string")).alias("user"),
        F.col("id").alias("timestamp"), *[F.lit(0.5).alias(c) for c in "xyz"],
    )
    trusted = spark.createDataFrame([("busy",)], "email string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lake.salted_join(readings, trusted, [("user", "email")], lake.SALTS, "left_semi")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 36_000 and max(sizes) < 0.5 * sum(sizes)
        assert lake.accelerometer_trusted(readings, trusted).count() == 36_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_plays_of_infinite_length_are_left_out_of_concurrent_plays(spark, sf):
    from pyspark.sql import functions as F

    from tidewater.plans.listening import peak_concurrent_plays

    events = spark.read.parquet(f"{sf}/listen_events.parquet").where("page = 'NextSong'").limit(50)
    endless = events.limit(1).withColumn("length", F.lit(float("inf"))).withColumn("line_no", F.lit(-1))
    with_it = peak_concurrent_plays(events.unionByName(endless)).orderBy("hour_start").collect()
    assert with_it == peak_concurrent_plays(events).orderBy("hour_start").collect() != []
