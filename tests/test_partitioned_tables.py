"""Tables of which a run changes or reads only some partitions: keyed tables, the daily zone and streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators.quality import Rule
from tidewater.plans import daily_zone, lake_build
from tidewater.sinks import keyed
from tidewater.sinks.catalog import reset_tables
from tidewater.streaming import zones

DAY = 86_400_000
TRAINING = "sensorreadingtime long, serialnumber string, distancefromobject int, timestamp long, x double, y double, z double"


def files(df):
    """Modification time by path, partition by partition."""
    return {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in df.inputFiles()}


def partition(path):
    return os.path.basename(os.path.dirname(path))


def test_upsert_rewrites_only_the_slots_of_its_keys(spark):
    rows = spark.createDataFrame([(i, i % 3, "old") for i in range(300)] + [(None, 1, "x")], "id long, item int, value string")
    stored = keyed.write_keyed(rows, "keyed_test", "values", ["id", "item"], slots=20)
    assert stored.count() == 300
    before = files(stored)
    batch = spark.createDataFrame([(5, 2, "new", 1), (5, 2, "newest", 2), (1000, 0, "added", 1), (None, 0, "x", 1)], "id int, item int, value string, at int")
    touched = {f"slot={r[0]}" for r in spark.sql("SELECT pmod(xxhash64(id, item), 20) FROM VALUES (5L, 2), (1000L, 0) AS t(id, item)").collect()}
    for _ in range(2):  # the second time is a replay
        stored = keyed.upsert_keyed(batch, "keyed_test", "values", ["at"])
        assert stored.count() == 301
        assert {r["id"]: r["value"] for r in stored.where("value <> 'old'").collect()} == {5: "newest", 1000: "added"}
        after = files(spark.table("keyed_test.values"))
        kept = {f: t for f, t in before.items() if partition(f) not in touched}
        assert kept and kept == {f: t for f, t in after.items() if partition(f) not in touched}
        assert not {f for f in before if partition(f) in touched} & after.keys()


def test_lookup_of_many_keys_reads_only_their_slots(spark):
    rows = [(i % 50, i % 7, f"value {i}") for i in range(500)]
    table = spark.createDataFrame(rows, "id long, part int, value string")
    keyed.write_keyed(table, "keyed_test", "many", ["id", "part"], slots=20)
    keys = spark.createDataFrame([(3, 1), (3, 1), (17, 2), (None, 1), (99, 0)], "id int, part int")
    found = keyed.lookup_keyed(spark, "keyed_test", "many", keys)
    assert sorted(map(tuple, found.collect())) == sorted(r for r in rows if r[:2] in {(3, 1), (17, 2)})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "slot" in plan.split("PartitionFilters: [")[1].split("]")[0]
    by_id = keyed.lookup_keyed(spark, "keyed_test", "many", keys.select("id"))
    assert by_id.count() == sum(r[0] in (3, 17) for r in rows)


def test_daily_zone_replaces_days_and_gains_columns(spark, tmp_path):
    reset_tables(spark, "daily_test", [daily_zone.TABLE])
    row = lambda day, x: (day * DAY + 7, "s", 1, day * DAY + 7, x, 0.0, 0.0)
    run = lambda rows: spark.createDataFrame(rows, TRAINING)
    write = lambda df, **options: daily_zone.write_training_days(df, str(tmp_path / "zone"), "daily_test", **options)
    write(run([row(1, 1.0), row(1, 1.0), row(2, 2.0)]))
    before = files(spark.table(f"daily_test.{daily_zone.TABLE}"))
    for _ in range(2):
        stored = write(run([row(2, 5.0), row(3, 3.0)]).withColumn("magnitude", F.abs("x")))
        days = sorted((r["day"].day, r["x"], r["magnitude"]) for r in stored.collect() if r["magnitude"] or r["x"] == 1.0)
        assert [d for d in days] == [(2, 1.0, None), (2, 1.0, None), (3, 5.0, 5.0), (4, 3.0, 3.0)] and stored.count() == 4
        after = files(stored)
        assert {f: t for f, t in before.items() if partition(f) == "day=1970-01-02"}.items() <= after.items()
    with pytest.raises(ValueError, match="evolve=False"):
        write(run([row(4, 1.0)]).withColumn("pace", F.lit(1)), evolve=False)
    assert write(run([row(4, 1.0)]), evolve=False).count() == 5


def test_stream_reads_only_the_days_of_a_batch(spark, tmp_path):
    source = str(tmp_path / "steps")
    owners = spark.createDataFrame([("s",)], "serialnumber string")
    arrive = lambda rows: spark.createDataFrame(rows, "sensorreadingtime long, serialnumber string, distancefromobject int").coalesce(1).write.mode("append").parquet(source)
    arrive([(1, "s", 1), (DAY, "s", 1), (DAY, "s", 1), (DAY, "other", 1)])
    first = zones.stream_step_trainer_trusted(spark, source, owners)
    assert first.count() == 2
    untouched = next(f for f in first.inputFiles() if "day=1970-01-01" in f).removeprefix("file://")
    with open(untouched, "rb") as f:
        content = f.read()
    with open(untouched, "wb") as f:  # deliberately corrupted for this test: reading it would fail
        f.write(b"x" * len(content))
    os.remove(f"{os.path.dirname(untouched)}/.{os.path.basename(untouched)}.crc")
    arrive([(DAY, "s", 1), (DAY, "s", 2), (2 * DAY, "s", 1)])
    second = zones.stream_step_trainer_trusted(spark, source, owners)
    with open(untouched, "wb") as f:
        f.write(content)
    assert sorted(r[0] // DAY for r in second.collect()) == [0, 1, 1, 2]


def test_rules_are_recorded_before_the_catalog_shows_the_zone(spark, monkeypatch):
    reset_tables(spark, "rules_test", ["readings", "zone_checks"])
    runs = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(x):
        runs.add(1)
        return x

    rules = [Rule("columns", "column_count"), Rule("many rows", "row_count", threshold=10), Rule("complete", "complete", "y", 2)]
    zone = spark.createDataFrame([(1, None), (2, 3), (3, 4)], "x int, y int").select(counted("x").alias("x"), "y")
    stored, outcomes = lake_build.check_and_write_zone(spark, zone, "rules_test", "readings", rules)
    assert [tuple(r)[1:] for r in outcomes.collect()] == [("columns", 2, True), ("many rows", 3, False), ("complete", 1, True)]
    assert stored.count() == 3 and runs.value == 3  # the zone is computed once

    def unwritable(*args, **kwargs):
        raise OSError("the log of outcomes cannot be written")

    with monkeypatch.context() as patch:
        patch.setattr(lake_build.quality, "observed_outcomes", unwritable)
        with pytest.raises(OSError):
            lake_build.check_and_write_zone(spark, zone.where("x = 1"), "rules_test", "readings", rules)
    assert spark.table("rules_test.readings").count() == 3


def test_rules_against_duplicates_are_evaluated_apart(spark):
    reset_tables(spark, "rules_test", ["repeats"])
    zone = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    _, outcomes = lake_build.check_and_write_zone(spark, zone, "rules_test", "repeats", [Rule("distinct", "no_duplicates")])
    assert [tuple(r) for r in outcomes.collect()] == [("repeats", "distinct", 1, False)]
