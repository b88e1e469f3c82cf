"""Approximate counts against exact ones, and the distance model against its baseline."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions import epoch_ms_to_date
from tidewater.plans import jobs
from tidewater.sources.tables import read_parquet_table


def test_approx_daily_listeners_within_five_percent(spark, sf):
    events = read_parquet_table(spark, sf, "listen_events").where(F.col("userId").isNotNull())
    exact = dict(
        events.groupBy(epoch_ms_to_date("ts").alias("day")).agg(F.countDistinct("userId")).collect()
    )
    approx = dict(jobs.approx_daily_listeners(spark, sf).collect())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_daily_devices_within_five_percent(spark, sf):
    steps = read_parquet_table(spark, sf, "step_trainer_landing")
    exact = dict(
        steps.groupBy(epoch_ms_to_date("sensorreadingtime").alias("day")).agg(F.countDistinct("serialnumber")).collect()
    )
    approx = dict(jobs.approx_daily_devices(spark, sf).collect())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distance_model_beats_mean_baseline_on_held_out_rows(spark, sf):
    from tidewater.plans.model import held_out

    table = jobs.machine_learning_curated_same_owner(spark, sf)
    mean = table.where(~held_out()).agg(F.avg("distancefromobject")).first()[0]
    preds = jobs.step_distance_model(spark, sf)
    assert preds.count() == table.where(held_out()).count()
    err = preds.agg(
        F.avg(F.abs(F.col("predicted") - F.col("distancefromobject"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("distancefromobject"))).alias("baseline"),
    ).first()
    assert err["model"] <= 0.8 * err["baseline"]
