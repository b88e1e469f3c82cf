"""Jobs whose steps are data: named SQL texts over input tables, earlier steps and named values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.fields import sql_step
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import write_with_layout
from tidewater.sources.tables import read_parquet_table

#: People who share their activity with friends, and how active each of them was per day.
FRIENDS_STEPS = (
    (
        "friends_customers",
        """
        SELECT * FROM {customer_landing}
        WHERE sharewithfriendsasofdate IS NOT NULL AND email <> :excluded_email
        """,
    ),
    (
        "friends_activity",
        """
        SELECT user, day, sum(instants) AS readings, count(*) AS active_seconds
        FROM (
            SELECT user, date_from_unix_date(CAST(floor(timestamp / 86400000) AS INT)) AS day,
                floor(timestamp / 1000) AS second, count(DISTINCT timestamp) AS instants
            FROM {accelerometer_landing}
            WHERE user IN (SELECT email FROM {friends_customers})
            GROUP BY ALL
        )
        GROUP BY user, day
        """,
    ),
)
DEMO_ACCOUNT = "fleet.demo@stepkit.test"


def run_sql_steps(
    spark: SparkSession,
    steps: Sequence[tuple[str, str]],
    inputs: Mapping[str, DataFrame],
    values: Mapping[str, object] | None = None,
    database: str = "sql_steps",
) -> DataFrame:
    """Run (name, SQL text) steps in order and store each result as the table ``database.name``.

    A text refers to inputs and earlier steps as ``{name}`` and to ``values`` as ``:name``. A
    step may replace an input of the same name for the steps after it. A failed step leaves
    the tables of later ones as they were. Returns the last step's table.
    """
    if not steps:
        raise ValueError("no steps to run")
    known = dict(inputs)
    for name, text in steps:
        result = sql_step(spark, text, values, **known)
        known[name] = write_with_layout(result, database, name, fresh_dir(spark, name), style="even")
    return known[steps[-1][0]]


def friends_activity_sql(
    spark: SparkSession,
    root: str,
    steps: Sequence[tuple[str, str]] = FRIENDS_STEPS,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Daily readings and active seconds of people who share with friends, by SQL steps.

    ``steps`` may be any texts over the landing tables. ``excluded_email`` in ``values`` names
    an account to leave out, by default the shared demo account.
    """
    tables = ("customer_landing", "accelerometer_landing", "step_trainer_landing")
    inputs = {name: read_parquet_table(spark, root, name) for name in tables}
    return run_sql_steps(spark, steps, inputs, {"excluded_email": DEMO_ACCOUNT} | dict(values or {}))
