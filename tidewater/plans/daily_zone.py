"""The training table kept by day, so that a run replaces only the days it brings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_ms_to_date
from tidewater.plans import jobs
from tidewater.schemas import TRAINING_COLUMNS
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import reset_tables
from tidewater.sinks.zones import write_zone

TABLE = "training_daily"


def write_training_days(rows: DataFrame, path: str, database: str = "lake", evolve: bool = True) -> DataFrame:
    """Put training rows into the daily zone in place of all that it held for their days.

    Other days keep their files. New columns are added to the table and are null in rows
    stored without them; with ``evolve=False`` rows that bring a new column are refused. ``path``
    is where a zone that does not exist yet is created. Repeating a run changes nothing.
    """
    dated = rows.withColumn("day", epoch_ms_to_date("sensorreadingtime"))
    return write_zone(dated, database, TABLE, path, "replace", ["day"], evolve)


def training_zone_daily(
    spark: SparkSession, root: str, new_from: date = date(2021, 3, 16), again: date = date(2021, 3, 15)
) -> DataFrame:
    """Fill a new daily zone in three runs and return it.

    The first brings the days before ``new_from``; the second the others, with the
    acceleration's ``magnitude`` as a new column; the third the day ``again`` with that column.
    """
    day = epoch_ms_to_date("sensorreadingtime")
    old = jobs.machine_learning_curated(spark, root).select(*TRAINING_COLUMNS)
    new = old.withColumn("magnitude", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z")))
    reset_tables(spark, "lake", [TABLE])
    zone = fresh_dir(spark, TABLE)
    for run in (old.where(day < new_from), new.where(day >= new_from), new.where(day == again)):
        stored = write_training_days(run, zone)
    return stored.select("day", *TRAINING_COLUMNS, "magnitude")
