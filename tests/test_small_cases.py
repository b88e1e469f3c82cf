"""Hand-made cases whose results can be counted by eye: plays, sessions, profiles, loads by manifest and prefix."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tests.test_warehouse_cases import EVENT_DDL, SONG_DDL, _event, _ms, _song
from tidewater.operators.keys import latest_per_key
from tidewater.plans import ingest_jobs, jobs, lake, motion, warehouse
from tidewater.schemas import ACCELEROMETER_DDL, CUSTOMER_DDL, STEP_TRAINER_DDL
from tidewater.sinks.catalog import write_with_layout


@pytest.fixture(scope="module")
def root(spark):
    """A folder with a small event log and song catalog made up for these tests."""
    sunday, monday = _ms("2021-03-07 23:59:59"), _ms("2021-03-08 00:00:00")
    events = [
        _event(1, "free", "Tide", "Ebb", sunday + 999, session=1, line=1),
        _event(1, "free", "Tide", "Ebb", sunday + 999, session=1, line=1),  # delivered twice
        _event(1, "paid", "Tide", "Ebb", monday, session=1, line=2),
        _event(2, "free", "Moon", "Ebb", monday + 5, session=2, line=3),
        _event(2, "free", "Lost", "Who", _ms("2021-03-14 23:59:59") + 999, session=2, line=4),
        _event(2, "free", "Moon", "Ebb", _ms("2021-03-15 00:00:00"), session=2, line=5),
        _event(3, "paid", None, None, monday, session=3, line=6, page="Home"),
    ]
    songs = [_song("s1", "Tide", "a1", "Ebb"), _song("s2", "Moon", "a1", "Ebb"), _song("s3", "Moon", "a1", "Ebb")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(events, EVENT_DDL).write.parquet(f"{folder}/listen_events.parquet")
    spark.createDataFrame(songs, SONG_DDL).write.parquet(f"{folder}/song_catalog.parquet")
    return folder


# User 1 plays Tide on Sunday (once, though delivered twice) and Monday; each play of Moon by
# user 2 matches two catalog songs; Lost matches none. User 1 is listed at two levels.
@pytest.mark.parametrize(
    "job, expected",
    [
        (jobs.unmatched_play_songs, {("Lost", "Who", 1)}),
        (jobs.latest_user_level, {(1, "Ann", "Lee", "F", "paid"), (2, "Ann", "Lee", "F", "free"), (3, "Ann", "Lee", "F", "paid")}),
        (jobs.top_songs_by_artist, {("Moon", "Ebb", 4), ("Tide", "Ebb", 2)}),
        (jobs.plays_by_user_level_between, {("free", 3), ("paid", 1)}),
        (jobs.plays_by_weekday, {(0, 1, 1), (1, 5, 2)}),
        (jobs.join_match_profile, {(7, 3, 1)}),
        (jobs.timestamp_profile, {(4, 6)}),
        (jobs.session_summary, {
            (1, 1, "2021-03-07 23:59:59", "2021-03-08 00:00:00", 2, 1),
            (2, 2, "2021-03-08 00:00:00", "2021-03-15 00:00:00", 3, 2),
        }),
        (jobs.daily_active_levels, {
            ("2021-03-07", "free", 1), ("2021-03-08", "paid", 1), ("2021-03-08", "free", 1),
            ("2021-03-14", "free", 1), ("2021-03-15", "free", 1),
        }),
        (jobs.subscription_periods, {
            (1, 1, "free", "2021-03-07 23:59:59", "2021-03-07 23:59:59", 1),
            (1, 2, "paid", "2021-03-08 00:00:00", "2021-03-08 00:00:00", 1),
            (2, 1, "free", "2021-03-08 00:00:00", "2021-03-15 00:00:00", 3),
            (3, 1, "paid", "2021-03-08 00:00:00", "2021-03-08 00:00:00", 0),
        }),
        (jobs.subscription_cohorts, {("1970-01-01", 3, 1, 0, 0)}),
        (jobs.listener_profiles, {
            (1, "Ann", "Lee", "F", "paid", "1970-01-01 00:00:00", "2021-03-07 23:59:59", "2021-03-08 00:00:00", 1, 2, "Ebb"),
            (2, "Ann", "Lee", "F", "free", "1970-01-01 00:00:00", "2021-03-08 00:00:00", "2021-03-15 00:00:00", 1, 3, "Ebb"),
            (3, "Ann", "Lee", "F", "paid", "1970-01-01 00:00:00", "2021-03-08 00:00:00", "2021-03-08 00:00:00", 1, 0, None),
        }),
        (jobs.peak_concurrent_plays, {
            ("2021-03-07 23:00:00", 1, "2021-03-07 23:59:59"), ("2021-03-08 00:00:00", 3, "2021-03-08 00:00:00"),
            ("2021-03-14 23:00:00", 1, "2021-03-14 23:59:59"), ("2021-03-15 00:00:00", 2, "2021-03-15 00:00:00"),
        }),
        (jobs.weekly_song_chart, {
            ("2021-03-01", "s1", "Tide", 1, 1, None), ("2021-03-08", "s1", "Tide", 1, 1, 1),
            ("2021-03-08", "s2", "Moon", 1, 1, None), ("2021-03-08", "s3", "Moon", 1, 1, None),
            ("2021-03-15", "s2", "Moon", 1, 1, 1), ("2021-03-15", "s3", "Moon", 1, 1, 1),
        }),
    ],
)
def test_small_log(spark, root, job, expected):
    found = rows(job(spark, root))
    assert set(found) == expected and len(found) == len(expected)


def test_time_range_reaches_the_scan(spark, root):
    events = warehouse.events_between(spark.read.parquet(f"{root}/listen_events.parquet"), "2021-03-08 00:00:00", "2021-03-14 23:59:59")
    assert events.count() == 4
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_reduced_dataset_keeps_the_latest_device(spark):
    # Made-up people for the test: A moved from device S1 to S2; B reads at the same instant.
    person = lambda email, serial, registered: ("N", email, "555-0100", "1990-01-01", serial, registered, 1, None, None, None)
    customers = spark.createDataFrame([person("a@x.test", "S1", 1), person("a@x.test", "S2", 2), person("b@x.test", "S3", 1)], CUSTOMER_DDL)
    readings = spark.createDataFrame([("a@x.test", 5, 1.0, 2.0, 3.0)] * 2 + [("b@x.test", 5, 4.0, 5.0, 6.0)], ACCELEROMETER_DDL)
    steps = spark.createDataFrame([(5, "S1", 10), (5, "S2", 20), (6, "S3", 30)], STEP_TRAINER_DDL)
    found = lake.reduced_dataset(customers, readings, steps).select("email", "serialnumber", "timestamp", "x", "distancefromobject")
    assert rows(found) == [("a@x.test", "S2", 5, 1.0, 20)]


@pytest.mark.parametrize("kind", ["int", "string", "date", "timestamp"])
def test_latest_per_key_orders_any_type(spark, kind):
    at = {"int": [1, 3, 2], "string": ["a", "c", "b"]}.get(kind, [dt.datetime(2021, 3, d) for d in (1, 3, 2)])
    data = [("k", at[0], 1), ("k", at[1], 9), ("k", at[1], 4), ("k", at[2], 0), ("k", None, 0), ("n", None, 7)]
    df = spark.createDataFrame(data, f"key string, at {'timestamp' if kind == 'date' else kind}, value int")
    latest = latest_per_key(df.withColumn("at", F.col("at").cast(kind)), "key", "at")
    assert {(r["key"], r["value"]) for r in latest.collect()} == {("k", 4), ("n", 7)}


def _lines(spark, files):
    return spark.createDataFrame([(p, i, b) for p, bodies in files.items() for i, b in enumerate(bodies)], "path string, line_no int, body string")


def test_a_failed_write_keeps_the_old_table(spark):
    folder = lambda: tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    write_with_layout(spark.range(3), "small_cases", "t", folder(), style="all", sort_by=["id"])
    with pytest.raises(Exception, match="stop"):
        failing = spark.range(2).withColumn("id", F.raise_error(F.lit("stop")).cast("long"))
        write_with_layout(failing, "small_cases", "t", folder(), key="id")
    assert spark.table("small_cases.t").count() == 3
    assert write_with_layout(spark.table("small_cases.t").where("id > 0"), "small_cases", "t", folder(), key="id").count() == 2


def test_longest_gap_within_and_between_hours(spark):
    hour = 3_600_000
    at = {"a": [0, 0, 9, 2 * hour, 2 * hour + 1], "b": [5, 10, 15], "c": [7, 7]}
    readings = spark.createDataFrame([(u, t, 1.0, 1.0, 1.0) for u, times in at.items() for t in times], ACCELEROMETER_DDL)
    assert set(rows(motion.reading_gaps(readings))) == {("a", 2 * hour - 9, 9, 2 * hour), ("b", 5, 5, 10), ("c", None, None, None)}


def test_motion_before_a_step_is_the_owners(spark):
    # Made-up people for the test: A owns S1; B moves at the same time.
    person = lambda email, serial: ("N", email, "555-0100", "1990-01-01", serial, 1, 1, 1, None, None)
    curated = spark.createDataFrame([person("a@x.test", "S1")] * 2 + [person("b@x.test", "S2")], CUSTOMER_DDL)
    moves = [("a@x.test", 1000, 9.0, 0.0, 0.0), ("a@x.test", 1001, 3.0, 4.0, 0.0), ("a@x.test", 2000, 0.0, 0.0, 1.0), ("b@x.test", 1500, 7.0, 0.0, 0.0)]
    readings = spark.createDataFrame(moves, ACCELEROMETER_DDL)
    steps = spark.createDataFrame([(2000, "S1", 10), (900, "S2", 20)], STEP_TRAINER_DDL)
    assert set(rows(motion.motion_features(steps, readings, curated))) == {(2000, "S1", 10, 2, 3.0, 1.0, 5.0), (900, "S2", 20, 0, None, None, None)}


@pytest.fixture(scope="module")
def landing(spark):
    """A folder with landing files made up for the tests, some of their records truncated."""
    files = {
        "song_data/A/B/x.json": ['{"song_id": "s1", "year": 1999}'], "song_data/A/y.json": ['{"song_id": '],
        "song_data/AB/z.json": ['{"song_id": "s2", "year": "soon"}', '{"song_id": "s3"}'],
        "log_data/2021/03/a.json": ['{"ts": 1}', "x"], "customer/landing/c.json": ['{"email": "a@x.test"}'] * 2,
    }
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _lines(spark, files).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def test_rejects_of_each_load_are_kept(spark, landing):
    expected = [
        ("staging_songs", "song_data/A/y.json", 0, None, "malformed", '{"song_id": '),
        ("staging_songs", "song_data/AB/z.json", 0, "year", "bad_value", '{"song_id": "s2", "year": "soon"}'),
        ("staging_events", "log_data/2021/03/a.json", 1, None, "malformed", "x"),
    ]
    first, second = (rows(ingest_jobs.load_error_history(spark, landing)) for _ in range(2))
    assert [r[1:] for r in first] == [r[1:] for r in second] == expected
    assert max(r[0] for r in first) < min(r[0] for r in second)
    kept = spark.table("staging.load_errors").select("load_id").distinct()
    assert {r[0] for r in first + second} <= {r[0] for r in kept.collect()}


def test_published_landing_tables(spark, landing):
    for _ in range(2):
        found = rows(ingest_jobs.landing_tables_publish(spark, landing))
        assert found == [("customer_landing", 10, 1, 2), ("accelerometer_landing", 5, 0, 0), ("step_trainer_landing", 3, 0, 0)]
