"""Inferred landing tables, key inventories, JSON-path loads, SQL steps and the audit of published fields."""

from __future__ import annotations

import json

import pytest

from tests.helpers import assert_same_bag, rows
from tidewater.operators.fields import drop_duplicates, drop_fields
from tidewater.plans import audit, ingest_jobs, lake, sql_steps
from tidewater.schemas import TRAINING_COLUMNS, struct
from tidewater.sources import inventory
from tidewater.sources.tables import read_parquet_table


def landing(spark, root, bodies):
    lines = [(path, i, body) for path, found in bodies.items() for i, body in enumerate(found)]
    spark.createDataFrame(lines, "path string, line_no int, body string").repartition(3).write.parquet(f"{root}/landing_files.parquet")
    return str(root)


# Records made up for these tests.
RECORDS = {
    "customer/landing/a.json": ['{"n": 5, "Mail": "x", "big": 9223372036854775807, "ok": true, "mix": 1, "none": null}', '{"n": 1} trailing', ""],
    "customer/landing/b.json": ['{"n": 0.5, "mail": "", "big": 1, "mix": {"a": [1]}, "ok": null}', '{"c": 1}{"d": 2}', "[1]"],
    "log_data/c.json": ['{"n": 5.0, "e": 12345678901234567890}', '{"h": 1, "h": 2}', "{'q': 1}", '{"n": 1e2, "e": 1}'],
}


def test_inferred_tables_lose_no_value(spark, tmp_path):
    report = ingest_jobs.landing_tables_inferred(spark, landing(spark, tmp_path, RECORDS))
    assert sorted(map(tuple, report.collect())) == [
        ("customer/landing", "big", "bigint", 2, 2),
        ("customer/landing", "mail", "string", 2, 2),
        ("customer/landing", "mix", "string", 2, 2),
        ("customer/landing", "n", "double", 2, 2),
        ("customer/landing", "none", "string", 0, 2),
        ("customer/landing", "ok", "boolean", 1, 2),
        ("log_data", "e", "double", 2, 3),
        ("log_data", "h", "bigint", 1, 3),
        ("log_data", "n", "double", 2, 3),
    ]
    stored = spark.table("inferred.customer_landing")
    assert sorted((r["n"], r["mail"], r["mix"]) for r in stored.collect()) == [(0.5, "", '{"a":[1]}'), (5.0, "x", "1")]


def test_no_landing_records_give_no_table(spark, tmp_path):
    root = landing(spark, tmp_path, {"log_data/a.json": ["", "{}"]})
    assert ingest_jobs.landing_tables_inferred(spark, root).collect() == []


def test_key_inventory_counts_single_objects_once(spark, tmp_path):
    bodies = ['{"b": 1} trailing', '{"c": 1}{"d": 2}', '{"h": 1, "h": "x"}', '{"h": 2.5}', '{"a": null}', "{'q': 1}", '{"t": 1']
    lines = spark.createDataFrame([("x/y/z.json", b) for b in bodies], "path string, body string")
    found = sorted(map(tuple, inventory.key_inventory(lines).collect()))
    assert found == [("x/y", "a", 1, ["null"]), ("x/y", "h", 2, ["integer", "number", "string"])]


def test_sql_steps_build_a_trusted_zone_from_data(spark, sf):
    tables = {name: read_parquet_table(spark, sf, name) for name in ("customer_landing", "accelerometer_landing")}
    steps = json.loads(json.dumps([
        ["consenting", "SELECT DISTINCT email FROM {customer_landing} WHERE sharewithresearchasofdate IS NOT NULL"],
        ["readings", "SELECT DISTINCT a.* FROM {accelerometer_landing} a LEFT SEMI JOIN {consenting} c ON a.user = c.email"],
    ]))
    zone = sql_steps.run_sql_steps(spark, steps, tables, database="steps_test")
    expected = lake.accelerometer_trusted(tables["accelerometer_landing"], lake.customer_trusted(tables["customer_landing"]))
    assert_same_bag(zone, expected.columns, rows(expected))
    assert spark.table("steps_test.readings").count() == zone.count()


def test_values_of_sql_steps_stay_values(spark):
    odd = "o'neil' OR 1 = 1 --"
    people = spark.createDataFrame([(odd,), ("x",)], "name string")
    steps = [("chosen", "SELECT * FROM {people} WHERE name = :who")]
    for who, found in ((odd, 1), ("' OR '' = '", 0), ("x", 1)):
        assert sql_steps.run_sql_steps(spark, steps, {"people": people}, {"who": who}, "steps_test").count() == found
    with pytest.raises(ValueError):
        sql_steps.run_sql_steps(spark, [], {})


def test_audit_finds_a_leaked_field(spark, sf):
    clean = audit.published_field_audit(spark, sf)
    assert clean.where("not permitted").isEmpty()
    place = audit.zone_location(spark, "lake.machine_learning_curated").removeprefix("file:")
    with open(f"{place}/part-leak.json", "w") as f:  # a record made up for this test
        f.write('{"x": 1.5, "email": "someone@example.test", "Y": 0, "phone": null}\n')
    found = audit.published_fields(spark, {"machine_learning_curated": TRAINING_COLUMNS})
    odd = {r["field"]: (r["records"], r["permitted"]) for r in found.where("field in ('email', 'Y', 'phone')").collect()}
    assert odd == {"email": (1, False), "Y": (1, True)}


def test_whole_row_duplicates_and_dropped_fields(spark):
    table = spark.createDataFrame([(1, None), (1, None), (None, None), (None, None), (1, "")], "a int, b string")
    assert drop_duplicates(table).count() == 3
    assert drop_fields(table, ["b"]).columns == ["a"]
    with pytest.raises(ValueError):
        drop_fields(table, ["c"])
