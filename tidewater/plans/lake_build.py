"""The lake promotion job: landing tables to trusted and curated zones and the training table.

Each zone is checked with the zone rule set while it is written; the outcome is
recorded, never used to block the write. Zones are written as JSON catalog tables, in
gzip files, and a rerun overwrites them, so counts never grow on a second run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.operators.quality import DEFAULT_ZONE_RULES, Rule
from tidewater.plans import lake
from tidewater.session import fresh_dir, shared_dir
from tidewater.sinks.zones import write_zone
from tidewater.sources.tables import read_parquet_table


def check_and_write_zone(
    spark: SparkSession,
    zone: DataFrame,
    database: str,
    table: str,
    rules: Sequence[Rule] = DEFAULT_ZONE_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Write a zone and record how it does by ``rules``, from metrics collected in the write itself.

    Outcomes are appended to ``database.zone_checks`` (one row per rule and zone, with the run
    and time) once the rows are written, but before the catalog shows them. A failed rule is
    recorded, not enforced. Only rules against duplicates need a pass of their own. Returns
    the stored zone and the outcomes.
    """
    apart = [r for r in rules if r.kind == "no_duplicates"]
    observed = [r for r in rules if r not in apart]
    watch = Observation()
    watched = zone.observe(watch, *[metric.alias(name) for name, metric in quality.observable(observed).items()])
    recorded: list[DataFrame] = []

    def record() -> None:
        found = quality.observed_outcomes(observed, len(zone.columns), watch.get)
        outcomes = spark.createDataFrame(found, "rule string, metric bigint, passed boolean")
        if apart:
            outcomes = outcomes.union(quality.evaluate_rules(zone, apart))
        outcomes = outcomes.select(F.lit(table).alias("table_name"), "rule", "metric", "passed")
        logged = outcomes.withColumns({"run_id": F.lit(uuid.uuid4().hex), "checked_at": F.current_timestamp()})
        write_zone(logged, database, "zone_checks", f"{shared_dir(spark)}/tidewater/zone_checks/{database}", mode="append")
        recorded.append(outcomes)

    stored = write_zone(watched, database, table, fresh_dir(spark, table), before_switch=record, compression="gzip")
    return stored, recorded[0]


def lake_zones(
    spark: SparkSession,
    customers: DataFrame,
    readings: DataFrame,
    steps: DataFrame,
    database: str = "lake",
) -> DataFrame:
    """Build the five zones in dependency order and report rows, columns and the rule per table.

    Each zone is computed from the zones stored before it, as the separate jobs of a
    lake would, so no zone's plan is recomputed by a later one.
    """
    report = []

    def record(name: str, df: DataFrame) -> None:
        report.append((name, df, len(df.columns)))

    record("customer_landing", customers)
    record("accelerometer_landing", readings)
    record("step_trainer_landing", steps)

    trusted, _ = check_and_write_zone(spark, lake.customer_trusted(customers), database, "customer_trusted")
    record("customer_trusted", trusted)
    acc, _ = check_and_write_zone(
        spark, lake.accelerometer_trusted(readings, trusted), database, "accelerometer_trusted"
    )
    record("accelerometer_trusted", acc)
    curated, _ = check_and_write_zone(
        spark, lake.customers_curated(trusted, readings), database, "customers_curated"
    )
    record("customers_curated", curated)
    step, _ = check_and_write_zone(
        spark, lake.step_trainer_trusted(steps, curated), database, "step_trainer_trusted"
    )
    record("step_trainer_trusted", step)
    ml, _ = check_and_write_zone(
        spark, lake.machine_learning_curated(step, acc, curated), database, "machine_learning_curated"
    )
    record("machine_learning_curated", ml)

    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(width).cast("int").alias("column_count"),
            F.lit(width > 0).alias("rule_passed"),
        )
        for name, df, width in report
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_zones_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the lake promotion over the landing tables in ``root`` and report each table."""
    return lake_zones(
        spark,
        read_parquet_table(spark, root, "customer_landing"),
        read_parquet_table(spark, root, "accelerometer_landing"),
        read_parquet_table(spark, root, "step_trainer_landing"),
    )
