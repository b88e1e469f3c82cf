"""The sensor lake: consent-gated trusted zones, curated zones and the training table.

Consent is only a null test on ``sharewithresearchasofdate``: 0 counts as consent,
and readings taken before the consent date are kept. Emails and serial numbers
are compared exactly (case and trailing blanks matter).

The semi-joins run against distinct keys (emails, serials), which Spark reduces
map-side. They are salted, so that the rows of a busy key (such as a shared demo
account) are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import salted_join
from tidewater.operators.keys import latest_per_key
from tidewater.schemas import CUSTOMER_COLUMNS, TRAINING_COLUMNS

CONSENT = "sharewithresearchasofdate"
#: Parts over which the rows of one account or device are spread in a join.
SALTS = 16


def customer_trusted(customers: DataFrame) -> DataFrame:
    """Customers who agreed to share data for research; all columns, repeats kept."""
    return customers.where(F.col(CONSENT).isNotNull())


def accelerometer_trusted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Distinct readings whose ``user`` is the email of at least one trusted customer."""
    emails = trusted.select(F.col("email").alias("user")).where(F.col("user").isNotNull()).distinct()
    return salted_join(readings, emails, [("user", "user")], SALTS, "left_semi", distinct=True)


def customers_curated(trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct trusted customers with at least one (landing) accelerometer reading."""
    users = readings.select(F.col("user").alias("email")).where(F.col("email").isNotNull()).distinct()
    return trusted.join(users, "email", "left_semi").select(*CUSTOMER_COLUMNS).distinct()


def step_trainer_trusted(steps: DataFrame, curated: DataFrame) -> DataFrame:
    """Distinct device readings of serial numbers owned by curated customers."""
    serials = curated.select("serialnumber").where(F.col("serialnumber").isNotNull()).distinct()
    readings = steps.select("sensorreadingtime", "serialnumber", "distancefromobject")
    return salted_join(readings, serials, [("serialnumber", "serialnumber")], SALTS, "left_semi", distinct=True)


def _owned_steps(steps: DataFrame, owners: DataFrame) -> DataFrame:
    """Step readings with the ``user`` who owns their device and their time as ``timestamp`` too."""
    owned = owners.select(F.col("serialnumber").alias("device"), F.col("email").alias("user"), *owners.columns[2:])
    columns = [steps[c] for c in ("sensorreadingtime", "serialnumber", "distancefromobject")]
    return salted_join(steps.select(*columns), owned, [("serialnumber", "device")], SALTS).drop("device").withColumn(
        "timestamp", F.col("sensorreadingtime")
    )


def machine_learning_curated(
    steps: DataFrame, readings: DataFrame, curated: DataFrame, same_owner: bool = False
) -> DataFrame:
    """The training table: step readings paired with accelerometer readings at the same instant.

    One row per triple (step row, reading with ``timestamp = sensorreadingtime``,
    curated customer row with ``email = user``), no de-duplication. By default the
    device owner is not checked, so a reading of another person at the same
    millisecond pairs too; ``same_owner=True`` also requires the customer row's
    serial number to equal the step row's.

    The customer side is reduced to a count of rows per email (per email and serial) and
    the pairs are replicated by that count, which is the same bag of rows as joining
    every customer row. Joins with customers are salted, so that the rows of a busy
    account or device are spread. With ``same_owner`` steps find their owner first and then
    meet only that person's readings; otherwise readings and steps meet on time alone. Both sides
    grow with the lake and are many times larger in memory than in their files, so neither is broadcast.
    """
    pairs = None if same_owner else steps.select("sensorreadingtime", "serialnumber", "distancefromobject").join(
        readings.select("user", "timestamp", "x", "y", "z").hint("merge"),
        F.col("sensorreadingtime") == F.col("timestamp"),
    )
    keys = ["email", "serialnumber"] if same_owner else ["email"]
    owners = (
        curated.where(F.col("email").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    if same_owner:
        owned = _owned_steps(steps, owners)
        matched = owned.join(readings.select("user", "timestamp", "x", "y", "z").hint("merge"), ["user", "timestamp"])
    else:
        matched = salted_join(pairs, owners, [("user", "email")], SALTS)
    return matched.select(
        *TRAINING_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_c")
    ).select(*TRAINING_COLUMNS)


def connected_row_count(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Number of (consenting customer, reading, step reading) triples that connect.

    A reading connects through ``user = email``, a step reading through the
    customer's serial number and ``sensorreadingtime = timestamp``. Every repeated
    row counts. Each input is first collapsed to a count per join key, so the joins
    carry multiplicities instead of rows and the answer is a sum of products.

    Readings find their owner's devices first and then meet only the steps of those, so
    the work does not grow with the number of people who read at the same instant.
    """
    c = (
        customer_trusted(customers)
        .groupBy("email", "serialnumber")
        .agg(F.count(F.lit(1)).alias("nc"))
    )
    a = (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy("user", "timestamp")
        .agg(F.count(F.lit(1)).alias("na"))
    )
    s = (
        steps.where(F.col("sensorreadingtime").isNotNull())
        .groupBy("serialnumber", F.col("sensorreadingtime").alias("timestamp"))
        .agg(F.count(F.lit(1)).alias("ns"))
    )
    connected = salted_join(a, c, [("user", "email")], SALTS).join(s, ["serialnumber", "timestamp"])
    return connected.agg(
        F.coalesce(F.sum(F.col("na") * F.col("ns") * F.col("nc")), F.lit(0)).cast("long").alias("row_count")
    )


def latest_customer_per_email(customers: DataFrame) -> DataFrame:
    """One customer row per email: the latest registration date, then the smallest serial."""
    return latest_per_key(
        customers.where(F.col("email").isNotNull()),
        "email",
        "registrationdate",
        descending=True,
        tie_break=["serialnumber"],
    ).select(*CUSTOMER_COLUMNS)


def reduced_dataset(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Each email's latest registration joined to its readings and its own device's readings.

    No consent filter. Distinct over the ten customer columns plus ``timestamp``,
    ``x``, ``y``, ``z`` and ``distancefromobject``. Steps find their device's owner first and then
    meet only that person's readings, which leaves equal rows side by side. The customer's
    columns come last, with few salts, since each one copies them all.
    """
    latest = latest_customer_per_email(customers)
    own_steps = _owned_steps(steps, latest.select("email", "serialnumber"))
    values = ["timestamp", "x", "y", "z", "distancefromobject"]
    own = readings.select("user", "timestamp", "x", "y", "z").join(own_steps, ["user", "timestamp"])
    found = own.select("user", *values).distinct()
    return salted_join(found, latest, [("user", "email")], SALTS // 4).select(*CUSTOMER_COLUMNS, *values)
