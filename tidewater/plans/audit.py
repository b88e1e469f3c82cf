"""Audits of what the published lake zones hold, read from their files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import union_all
from tidewater.plans.lake_build import lake_zones_build
from tidewater.schemas import ACCELEROMETER_SCHEMA, CUSTOMER_COLUMNS, STEP_TRAINER_SCHEMA, TRAINING_COLUMNS
from tidewater.sources.inventory import object_values

#: The fields that each zone may publish.
PERMITTED = {
    "customer_trusted": CUSTOMER_COLUMNS,
    "accelerometer_trusted": tuple(ACCELEROMETER_SCHEMA.fieldNames()),
    "customers_curated": CUSTOMER_COLUMNS,
    "step_trainer_trusted": tuple(STEP_TRAINER_SCHEMA.fieldNames()),
    "machine_learning_curated": TRAINING_COLUMNS,
}


def zone_location(spark: SparkSession, table: str) -> str:
    """Where the catalog says that the files of a table lie."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def published_fields(spark: SparkSession, permitted: Mapping[str, Sequence[str]], database: str = "lake") -> DataFrame:
    """Which fields the stored records of JSON zones hold, and whether the zone may publish them.

    The files are read as text, so fields that the catalog does not declare are found too.
    One row per zone and field with a value in some record: ``table_name``, ``field`` as
    stored, ``records`` with a non-null value there, and ``permitted``, which ignores letter case.
    """
    found = []
    for table, fields in permitted.items():
        lines = spark.read.option("recursiveFileLookup", "true").text(zone_location(spark, f"{database}.{table}"))
        values = lines.select(F.explode_outer(object_values(F.col("value"))).alias("field", "held"))
        held = values.where("field is not null and not is_variant_null(held)")
        allowed = F.lower("field").isin([f.lower() for f in fields])
        counted = held.groupBy("field").agg(F.count("*").alias("records"))
        found.append(counted.select(F.lit(table).alias("table_name"), "field", "records", allowed.alias("permitted")))
    return union_all(found)


def published_field_audit(
    spark: SparkSession, root: str, permitted: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Build the five lake zones and list the fields that their stored records hold."""
    lake_zones_build(spark, root)
    return published_fields(spark, PERMITTED | dict(permitted or {}))
