"""Physical-plan checks: filters reach the scans, semi-joins stay semi-joins, no Python or cartesian work."""

from __future__ import annotations

import pytest

from tests.helpers import rows
from tidewater.plans import analytics, jobs, lake, serving, warehouse
from tidewater.plans.serving import ARRIVAL
from tidewater.sources.tables import read_parquet_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf):
    return {n: read_parquet_table(spark, sf, n) for n in (
        "listen_events", "song_catalog", "customer_landing", "accelerometer_landing", "step_trainer_landing")}


def _no_slow_paths(plan: str) -> None:
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_play_filter_and_columns_reach_the_scan(tables):
    plan = _plan(warehouse.songplay_rows(tables["listen_events"], tables["song_catalog"]))
    assert "EqualTo(page,NextSong)" in plan and "IsNotNull(userId)" in plan
    assert "registration" not in plan.split("ReadSchema")[1].split("\n")[0]
    _no_slow_paths(plan)


def test_trusted_zone_is_a_semi_join(tables):
    trusted = lake.customer_trusted(tables["customer_landing"])
    plan = _plan(lake.accelerometer_trusted(tables["accelerometer_landing"], trusted))
    assert "LeftSemi" in plan and "IsNotNull(sharewithresearchasofdate)" in plan
    _no_slow_paths(plan)


def test_reports_have_no_global_window_or_slow_path(tables):
    events, songs = tables["listen_events"], tables["song_catalog"]
    plays = warehouse.songplay_rows(events, songs)
    for df in (
        analytics.top_songs(plays, warehouse.dim_songs(songs)),
        analytics.plays_by_weekday(plays, warehouse.dim_time(events)),
        lake.connected_row_count(tables["customer_landing"], tables["accelerometer_landing"], tables["step_trainer_landing"]),
        serving.session_item_history(serving.consolidate_events(events, keep=ARRIVAL)),
        lake.latest_customer_per_email(tables["customer_landing"]),
    ):
        plan = _plan(df)
        _no_slow_paths(plan)
        assert "Window" not in plan


def test_results_ignore_partition_count(spark, tables):
    events, songs = tables["listen_events"], tables["song_catalog"]
    base = sorted(analytics.plays_by_hour(warehouse.songplay_rows(events, songs), warehouse.dim_time(events)).collect())
    spread = sorted(
        analytics.plays_by_hour(
            warehouse.songplay_rows(events.repartition(13), songs.repartition(3)), warehouse.dim_time(events)
        ).collect()
    )
    assert base == spread


def test_stored_fact_and_time_join_without_a_shuffle(spark, sf):
    from tidewater.plans import jobs

    fact = jobs.fact_songplays(spark, sf)
    time = jobs.dim_time(spark, sf)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(time, "start_time").groupBy("hour").count()
        plan = _plan(joined)
        before_agg = plan.split("HashAggregate")[-1]
        assert "SortMergeJoin" in plan
        assert "Exchange hashpartitioning(start_time" not in plan, before_agg
        assert sorted(rows(joined)) == sorted(rows(analytics.plays_by_hour(fact, time)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_salted_fact_join_gives_the_same_rows(spark, tables):
    events, songs = tables["listen_events"], tables["song_catalog"]
    plain = sorted(rows(warehouse.songplay_rows(events, songs)), key=str)
    salted = warehouse.songplay_rows(events, songs, salt_buckets=8)
    assert sorted(rows(salted), key=str) == plain
    assert "_salt" in _plan(salted)


def test_salted_join_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.joins import salted_join

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # One key holds most of the left rows.
        left = spark.range(0, 20000).select(F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id")).alias("k"), "id")
        right = spark.createDataFrame([(0, "hot"), (5, "five")], "k2 long, label string")
        joined = salted_join(left, right, [("k", "k2")], 16)
        hot = left.where("k = 0").count()
        assert joined.count() == hot
        sizes = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(sizes) > 2 and max(r["count"] for r in sizes) < hot / 2
        assert salted_join(left, right, [("k", "k2")], 4, "left_semi").count() == joined.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def _copies_are_never_broadcast(df) -> None:
    joins = [line for line in _plan(df).split("\n") if "Join " in line and "_salt" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]


def test_training_table_gathers_no_salted_copies_on_the_driver(spark, sf):
    _copies_are_never_broadcast(jobs._training(spark, sf, same_owner=False))


def test_trusted_readings_are_made_distinct_where_the_join_left_them(tables):
    trusted = lake.customer_trusted(tables["customer_landing"])
    plan = _plan(lake.accelerometer_trusted(tables["accelerometer_landing"], trusted))
    assert "Exchange" not in plan.split("SortMergeJoin")[0]


def test_same_owner_training_gathers_no_salted_copies_on_the_driver(spark, sf):
    _copies_are_never_broadcast(jobs._training(spark, sf, same_owner=True))


def test_motion_features_gather_no_salted_copies_on_the_driver(spark, sf):
    _copies_are_never_broadcast(jobs.motion_features(spark, sf))


@pytest.mark.parametrize("same_owner", [False, True])
def test_steps_and_readings_meet_without_a_broadcast(spark, sf, same_owner):
    joins = [line for line in _plan(jobs._training(spark, sf, same_owner)).split("\n") if "Join " in line and "timestamp#" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]
