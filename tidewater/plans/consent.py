"""Withdrawn consent: take people out of every trusted and curated zone.

The zones are reduced from what they hold, without going back to the landing tables: rows
that name a person go by email, readings of a device go when none of its curated owners is
left, and the training table, which names nobody, is derived again from the reduced zones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import lake
from tidewater.session import fresh_dir
from tidewater.sinks.zones import write_zone
from tidewater.sources.tables import read_parquet_table

ZONES = ("customer_trusted", "accelerometer_trusted", "customers_curated", "step_trainer_trusted", "machine_learning_curated")
#: Zones of readings, which are large enough to be worth compressing.
READING_ZONES = ("accelerometer_trusted", "step_trainer_trusted", "machine_learning_curated")


def withdrawn_emails(customers: DataFrame) -> DataFrame:
    """Emails whose latest registration has no consent although another one has."""
    latest = lake.latest_customer_per_email(customers).where(F.col(lake.CONSENT).isNull()).select("email")
    return latest.join(lake.customer_trusted(customers).select("email"), "email", "left_semi")


def without_people(
    zones: dict[str, DataFrame], emails: DataFrame, keep: Callable[[str, DataFrame], DataFrame] = lambda name, zone: zone
) -> dict[str, DataFrame]:
    """The five lake zones as they would be had the people with these emails never registered.

    ``emails`` has one column ``email``, compared exactly; unknown, repeated and null ones
    change nothing. ``keep`` may store each zone under its name and return what it stored,
    so that later zones are not computed from the start again.
    """
    gone = emails.select("email").where("email is not null").distinct()
    named = lambda name: zones[name].join(gone, "email", "left_anti").select(*zones[name].columns)
    readings = zones["accelerometer_trusted"]
    known = readings.join(gone.withColumnRenamed("email", "user"), "user", "left_anti").select(*readings.columns)
    trusted = keep("customer_trusted", named("customer_trusted"))
    readings = keep("accelerometer_trusted", known)
    curated = keep("customers_curated", named("customers_curated"))
    steps = keep("step_trainer_trusted", lake.step_trainer_trusted(zones["step_trainer_trusted"], curated))
    training = keep("machine_learning_curated", lake.machine_learning_curated(steps, readings, curated))
    return dict(zip(ZONES, [trusted, readings, curated, steps, training]))


def consent_withdrawal(
    spark: SparkSession, root: str, emails: list[str] | None = None, database: str = "lake"
) -> DataFrame:
    """Build the lake zones, take people out of all of them and report each zone's size before and after.

    ``emails`` are the people to remove, by default those whose latest registration withdrew
    an earlier consent. Rows are counted while they are written, so no zone is read again for
    its size. The catalog shows the reduced zones once each is complete. Then the
    files that this run wrote with those people are deleted. Files of earlier runs are not
    touched: no table shows them, and the storage's lifecycle rule has to expire them.
    """
    customers = read_parquet_table(spark, root, "customer_landing")
    readings = read_parquet_table(spark, root, "accelerometer_landing")
    gone = withdrawn_emails(customers) if emails is None else spark.createDataFrame([(e,) for e in emails], "email string")
    # Stored, so that Spark knows how few they are and need not move the readings to find them.
    listed = fresh_dir(spark, "withdrawn_emails")
    gone.where("email is not null").distinct().write.parquet(listed)
    gone = spark.read.parquet(listed)
    written: dict[str, str] = {}
    sizes: dict[str, list[int]] = {name: [] for name in ZONES}

    def store(name: str, zone: DataFrame) -> DataFrame:
        written[name], watch = fresh_dir(spark, name), Observation()
        counted = zone.observe(watch, F.count(F.lit(1)).alias("rows"))
        stored = write_zone(counted, database, name, written[name], compression="gzip" if name in READING_ZONES else "none")
        sizes[name].append(watch.get["rows"])
        return stored

    trusted = store("customer_trusted", lake.customer_trusted(customers))
    known = store("accelerometer_trusted", lake.accelerometer_trusted(readings, trusted))
    curated = store("customers_curated", lake.customers_curated(trusted, readings))
    steps = read_parquet_table(spark, root, "step_trainer_landing")
    steps = store("step_trainer_trusted", lake.step_trainer_trusted(steps, curated))
    training = store("machine_learning_curated", lake.machine_learning_curated(steps, known, curated))
    zones = dict(zip(ZONES, [trusted, known, curated, steps, training]))
    replaced = [listed, *written.values()]
    without_people(zones, gone, store)
    _delete_own(spark, replaced)
    return spark.createDataFrame([(name, *counts) for name, counts in sizes.items()], "table_name string, rows_before bigint, rows_after bigint")


def _delete_own(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that the calling run itself made, in whatever file system they are."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(conf).delete(path, True):
            raise OSError(f"could not delete {folder}")
