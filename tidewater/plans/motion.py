"""Reports and features on accelerometer readings: gaps, consent dates and motion before a step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import salted_join
from tidewater.plans.lake import CONSENT, SALTS, customer_trusted

HOUR_MS = 3_600_000


def reading_gaps(readings: DataFrame) -> DataFrame:
    """The longest time between consecutive readings of each user (null for a single reading time).

    Gaps are found within each hour of a user and then between those hours, so that a busy
    account is spread over many tasks. Of equally long gaps the earliest counts.
    """
    gap = lambda start, end: F.struct((start - end).alias("order"), start.alias("start"), end.alias("end"))
    times = readings.select("user", F.col("timestamp").alias("time")).distinct().withColumn("hour", F.floor(F.col("time") / HOUR_MS))
    before = F.lag("time").over(Window.partitionBy("user", "hour").orderBy("time"))
    hours = times.withColumn("before", before).groupBy("user", "hour").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.min(F.when(F.col("before").isNotNull(), gap(F.col("before"), F.col("time")))).alias("inside"),
    )
    last = F.lag("last").over(Window.partitionBy("user").orderBy("hour"))
    longest = hours.withColumn("before", last).groupBy("user").agg(
        F.least(F.min("inside"), F.min(F.when(F.col("before").isNotNull(), gap(F.col("before"), F.col("first"))))).alias("gap")
    )
    return longest.select(
        "user", (-F.col("gap.order")).alias("largest_gap_ms"), F.col("gap.start").alias("gap_start"), F.col("gap.end").alias("gap_end")
    )


def readings_before_consent(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Users of the trusted zone with readings from before their first consent date, and how many."""
    dates = customer_trusted(customers).groupBy("email").agg(F.min(CONSENT).alias("consent_date"))
    dated = salted_join(readings.select("user", "timestamp", "x", "y", "z"), dates, [("user", "email")], SALTS, distinct=True)
    counted = dated.groupBy("user", "consent_date").agg(
        F.count("*").alias("readings"), F.count_if(F.col("timestamp") < F.col("consent_date")).alias("early_readings")
    )
    return counted.where("early_readings > 0")


def motion_features(steps: DataFrame, readings: DataFrame, curated: DataFrame, window_ms: int = 1000) -> DataFrame:
    """How strongly the device's owner moved in the ``window_ms`` up to each step reading.

    Takes the trusted steps and readings and the curated customers. Time is cut into
    slices as long as the window, which therefore touches two of them: each step meets only
    readings of its own device in those slices. A step without motion has no magnitudes.
    """
    slice_of = lambda time: F.floor(time / window_ms)
    owners = curated.select("email", F.col("serialnumber").alias("device")).distinct()
    owned = salted_join(readings, owners, [("user", "email")], SALTS).select(
        "device",
        F.col("timestamp").alias("time"),
        slice_of(F.col("timestamp")).alias("time_slice"),
        F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z")).alias("magnitude"),
    )
    end = F.col("sensorreadingtime")
    windows = steps.withColumn("_slice", F.explode(F.array(slice_of(end) - 1, slice_of(end))))
    inside = (
        (F.col("serialnumber") == F.col("device"))
        & (F.col("_slice") == F.col("time_slice"))
        & (F.col("time") > end - window_ms)
        & (F.col("time") <= end)
    )
    return windows.join(owned, inside, "left").groupBy("sensorreadingtime", "serialnumber", "distancefromobject").agg(
        F.count("time").alias("readings"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.min("magnitude").alias("min_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
    )
