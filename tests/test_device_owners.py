"""Steps find their device's owner first, whoever else reads at the same instant."""

from __future__ import annotations

from tests.helpers import rows
from tidewater.plans import lake
from tidewater.schemas import ACCELEROMETER_DDL, CUSTOMER_DDL, STEP_TRAINER_DDL


def _people(spark):
    # Made up for the test: P registered a second device later; Q reads at the same instants.
    customer = lambda email, serial, date: (email, email, "555-0100", "1990-01-01", serial, date, date, 1, None, None)
    customers = [customer("p@x.test", "OLD", 1), customer("p@x.test", "NEW", 2), customer("q@x.test", "Q", 1)]
    readings = [("p@x.test", 100, 1.0, 2.0, 3.0)] * 2 + [("q@x.test", 100, 4.0, 5.0, 6.0), ("p@x.test", 101, 0.0, 0.0, 0.0)]
    steps = [(100, "OLD", 40), (100, "NEW", 50), (100, "NEW", 50), (101, "Q", 60)]
    return [spark.createDataFrame(r, s) for r, s in ((customers, CUSTOMER_DDL), (readings, ACCELEROMETER_DDL), (steps, STEP_TRAINER_DDL))]


def _shuffled_by(df, column: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(f"Exchange hashpartitioning({column}#" in line for line in plan.split("\n"))


def test_reduced_dataset_moves_each_reading_once(spark):
    customers, readings, steps = _people(spark)
    reduced = lake.reduced_dataset(customers, readings, steps)
    assert rows(reduced.select("email", "serialnumber", "timestamp", "x", "distancefromobject")) == [("p@x.test", "NEW", 100, 1.0, 50)]
    assert _shuffled_by(reduced, "user") == 2  # readings and steps, by person and time; equal rows are dropped there
