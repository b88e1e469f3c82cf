"""Hand-made cases for the lake: consent, repeated emails, readings at the same instant."""

from __future__ import annotations

from tests.helpers import rows
from tidewater.operators.keys import latest_per_key
from tidewater.plans import lake
from tidewater.schemas import ACCELEROMETER_DDL, CUSTOMER_DDL, STEP_TRAINER_DDL


def _customer(name, email, serial, reg, consent):
    return (name, email, "555-0100", "1990-01-01", serial, reg, reg, consent, None, None)


def test_consent_is_only_a_null_test(spark):
    # Made-up customers for the test: consent absent, 0, and later than any reading.
    customers = spark.createDataFrame(
        [
            _customer("A", "a@x.test", "S1", 10, None),
            _customer("B", "b@x.test", "S2", 10, 0),
            _customer("C", "c@x.test", "S3", 10, 99_999_999_999),
            _customer("C", "c@x.test", "S3", 10, 99_999_999_999),
        ],
        CUSTOMER_DDL,
    )
    trusted = lake.customer_trusted(customers)
    assert sorted(r["customername"] for r in trusted.collect()) == ["B", "C", "C"]
    readings = spark.createDataFrame(
        [("a@x.test", 5, 0.0, 0.0, 9.8), ("b@x.test", 5, 0.0, 0.0, 9.8), ("c@x.test", 6, 1.0, 0.0, 9.8),
         ("c@x.test", 6, 1.0, 0.0, 9.8), ("C@x.test", 7, 1.0, 0.0, 9.8)],
        ACCELEROMETER_DDL,
    )
    acc = lake.accelerometer_trusted(readings, trusted)
    assert sorted(rows(acc)) == [("b@x.test", 5, 0.0, 0.0, 9.8), ("c@x.test", 6, 1.0, 0.0, 9.8)]
    curated = lake.customers_curated(trusted, readings)
    assert sorted(r["customername"] for r in curated.collect()) == ["B", "C"]


def test_training_pairs_by_time_and_multiplies_by_registrations(spark):
    # Made-up people for the test: two share an instant; one email has two registrations.
    customers = spark.createDataFrame(
        [_customer("P", "p@x.test", "SP", 1, 1), _customer("P", "p@x.test", "SP2", 2, 1), _customer("Q", "q@x.test", "SQ", 1, 1)],
        CUSTOMER_DDL,
    )
    readings = spark.createDataFrame(
        [("p@x.test", 100, 1.0, 2.0, 3.0), ("q@x.test", 100, 4.0, 5.0, 6.0)], ACCELEROMETER_DDL
    )
    steps = spark.createDataFrame([(100, "SP", 40), (100, "SQ", 50)], STEP_TRAINER_DDL)
    trusted = lake.customer_trusted(customers)
    curated = lake.customers_curated(trusted, readings)
    st = lake.step_trainer_trusted(steps, curated)
    acc = lake.accelerometer_trusted(readings, trusted)
    ml = lake.machine_learning_curated(st, acc, curated)
    # 2 steps x 2 readings at t=100, and every p@ pair doubles (two curated rows).
    assert ml.count() == 6
    same = lake.machine_learning_curated(st, acc, curated, same_owner=True)
    assert sorted(rows(same)) == [(100, "SP", 40, 100, 1.0, 2.0, 3.0), (100, "SQ", 50, 100, 4.0, 5.0, 6.0)]
    assert lake.connected_row_count(customers, readings, steps).first()[0] == 2


def test_latest_per_key_picks_latest_then_smallest_serial(spark):
    customers = spark.createDataFrame(
        [_customer("A", "a@x.test", "S9", 5, 1), _customer("A", "a@x.test", "S2", 9, 1),
         _customer("A", "a@x.test", "S1", 9, 1), _customer("B", "b@x.test", "S5", None, 1),
         _customer("B", "b@x.test", "S6", 3, 1)],
        CUSTOMER_DDL,
    )
    latest = lake.latest_customer_per_email(customers)
    assert sorted((r["email"], r["serialnumber"]) for r in latest.collect()) == [("a@x.test", "S1"), ("b@x.test", "S6")]
    earliest = latest_per_key(customers, "email", "registrationdate", descending=False, tie_break=["serialnumber"])
    assert sorted((r["email"], r["serialnumber"]) for r in earliest.collect()) == [("a@x.test", "S9"), ("b@x.test", "S6")]


def test_lake_build_reruns_overwrite_and_log_rule_outcomes(spark, sf):
    from tidewater.plans.lake_build import lake_zones_build

    first = {r["table_name"]: r["row_count"] for r in lake_zones_build(spark, sf).collect()}
    log_before = spark.table("lake.zone_checks").count()
    second = {r["table_name"]: r["row_count"] for r in lake_zones_build(spark, sf).collect()}
    assert first == second
    assert spark.table("lake.zone_checks").count() == log_before + 5
    assert spark.table("lake.machine_learning_curated").columns == [
        "sensorreadingtime", "serialnumber", "distancefromobject", "timestamp", "x", "y", "z"
    ]


def test_zones_are_stored_compressed(spark, sf):
    from tidewater.plans.lake_build import lake_zones_build

    lake_zones_build(spark, sf)
    for zone in ("customer_trusted", "accelerometer_trusted", "customers_curated", "step_trainer_trusted", "machine_learning_curated"):
        files = spark.table(f"lake.{zone}").inputFiles()
        assert files and all(f.endswith(".json.gz") for f in files)
