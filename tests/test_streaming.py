"""Streams over several arriving files: exactly the batch result, and no repeats after a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, rows
from tidewater.plans import lake, serving
from tidewater.plans.serving import ARRIVAL
from tidewater.sources.tables import read_parquet_table
from tidewater.streaming import zones


def _arrive(df, folder: str, part: int, parts: int, key: str) -> None:
    """Add one hash bucket of ``df`` to ``folder`` as a new file, as if it had just arrived."""
    df.where(F.pmod(F.hash(key), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def _split(df, folder: str, parts: int, key: str) -> None:
    for i in range(parts):
        _arrive(df, folder, i, parts, key)


def test_accelerometer_stream_is_distinct_across_batches_and_restarts(spark, sf):
    customers = read_parquet_table(spark, sf, "customer_landing")
    readings = read_parquet_table(spark, sf, "accelerometer_landing")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/readings"
    # Files are cut by x, so exact repeats of a reading can land in different files
    # and de-duplication has to work across batches and across the restart.
    _arrive(readings, folder, 0, 3, "x")
    first = zones.stream_accelerometer_trusted(spark, folder, customers, max_files_per_trigger=1).count()
    _arrive(readings, folder, 1, 3, "x")
    _arrive(readings, folder, 2, 3, "x")
    _arrive(readings, folder, 0, 3, "x")
    whole = zones.stream_accelerometer_trusted(spark, folder, customers, max_files_per_trigger=1)
    expected = lake.accelerometer_trusted(readings, lake.customer_trusted(customers))
    assert_same_bag(whole, expected.columns, rows(expected))
    again = zones.stream_accelerometer_trusted(spark, folder, customers, max_files_per_trigger=1)
    assert again.count() == whole.count() and first <= whole.count()


def test_customer_stream_keeps_input_repeats_once(spark, sf):
    customers = read_parquet_table(spark, sf, "customer_landing")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/customers"
    _split(customers, src, 3, "email")
    out = zones.stream_customer_trusted(spark, src, max_files_per_trigger=1)
    expected = lake.customer_trusted(customers)
    assert_same_bag(out.select(*expected.columns), expected.columns, rows(expected))
    rerun = zones.stream_customer_trusted(spark, src, max_files_per_trigger=1)
    assert rerun.count() == out.count()


def test_session_item_stream_lets_newest_line_win_across_batches(spark, sf):
    events = read_parquet_table(spark, sf, "listen_events")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    _split(events, src, 3, "line_no")
    out = zones.stream_session_item_history(spark, src, max_files_per_trigger=1)
    expected = serving.session_item_history(serving.consolidate_events(events, keep=ARRIVAL))
    assert_same_bag(out, expected.columns, rows(expected))


def test_plays_by_hour_stream_counts_each_tuple_once(spark, sf):
    from tidewater.plans import analytics, warehouse

    events = read_parquet_table(spark, sf, "listen_events")
    songs = read_parquet_table(spark, sf, "song_catalog")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    # Cut by line number, so a repeated tuple can arrive in a later file than its first copy.
    _arrive(events, folder, 0, 2, "line_no")
    zones.stream_plays_by_hour(spark, folder, songs, max_files_per_trigger=1)
    _arrive(events, folder, 1, 2, "line_no")
    out = zones.stream_plays_by_hour(spark, folder, songs, max_files_per_trigger=1)
    expected = analytics.plays_by_hour(warehouse.songplay_rows(events, songs), warehouse.dim_time(events))
    assert rows(out) == rows(expected)


def test_step_trainer_stream_matches_batch_zone(spark, sf):
    customers = read_parquet_table(spark, sf, "customer_landing")
    readings = read_parquet_table(spark, sf, "accelerometer_landing")
    steps = read_parquet_table(spark, sf, "step_trainer_landing")
    curated = lake.customers_curated(lake.customer_trusted(customers), readings)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/steps"
    _split(steps, folder, 3, "distancefromobject")
    out = zones.stream_step_trainer_trusted(spark, folder, curated, max_files_per_trigger=1)
    expected = lake.step_trainer_trusted(steps, curated)
    assert_same_bag(out, expected.columns, rows(expected))


def test_session_item_stream_keeps_newer_row_when_older_arrives_later(spark, sf):
    events = read_parquet_table(spark, sf, "listen_events")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/late"
    template = events.where(F.col("artist").isNotNull()).limit(1)
    newer = template.select(
        *[F.lit("newer").alias(c) if c == "artist" else F.lit("log_data/2021-03-20.json").alias(c) if c == "log_file"
          else F.col(c) for c in events.columns]
    )
    older = template.select(
        *[F.lit("older").alias(c) if c == "artist" else F.lit("log_data/2021-03-02.json").alias(c) if c == "log_file"
          else F.col(c) for c in events.columns]
    )
    newer.write.mode("append").parquet(folder)
    zones.stream_session_item_history(spark, folder, max_files_per_trigger=1)
    older.write.mode("append").parquet(folder)
    out = zones.stream_session_item_history(spark, folder, max_files_per_trigger=1)
    assert [r["artist"] for r in out.collect()] == ["newer"]
