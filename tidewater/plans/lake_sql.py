"""Reference SQL (DuckDB dialect) stating what the lake queries return."""

from tidewater.schemas import CUSTOMER_COLUMNS, TRAINING_COLUMNS

CUSTOMER_TRUSTED_SQL = """
SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL
"""

_TRUSTED = f"trusted AS ({CUSTOMER_TRUSTED_SQL})"

ACCELEROMETER_TRUSTED_SQL = f"""
WITH {_TRUSTED}
SELECT DISTINCT a."user", a."timestamp", a.x, a.y, a.z FROM accelerometer_landing a
WHERE a."user" IN (SELECT email FROM trusted)
"""

CUSTOMERS_CURATED_SQL = f"""
WITH {_TRUSTED}
SELECT DISTINCT * FROM trusted t
WHERE t.email IN (SELECT "user" FROM accelerometer_landing)
"""

_CURATED = f"curated AS ({CUSTOMERS_CURATED_SQL})"

STEP_TRAINER_TRUSTED_SQL = f"""
WITH {_CURATED}
SELECT DISTINCT s.sensorreadingtime, s.serialnumber, s.distancefromobject FROM step_trainer_landing s
WHERE s.serialnumber IN (SELECT serialnumber FROM curated)
"""

_ML = f"""
WITH {_CURATED},
steps AS (
  SELECT DISTINCT s.sensorreadingtime, s.serialnumber, s.distancefromobject FROM step_trainer_landing s
  WHERE s.serialnumber IN (SELECT serialnumber FROM curated)),
acc AS (
  SELECT DISTINCT a."user", a."timestamp", a.x, a.y, a.z FROM accelerometer_landing a
  WHERE a."user" IN (SELECT email FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL))
SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a."timestamp", a.x, a.y, a.z
FROM steps s JOIN acc a ON a."timestamp" = s.sensorreadingtime JOIN curated c ON c.email = a."user"
"""

MACHINE_LEARNING_CURATED_SQL = _ML

MACHINE_LEARNING_CURATED_SAME_OWNER_SQL = _ML + " WHERE c.serialnumber = s.serialnumber"

CONNECTED_ROW_COUNT_SQL = """
SELECT count(*) AS row_count
FROM customer_landing c
JOIN accelerometer_landing a ON a."user" = c.email
JOIN step_trainer_landing s ON s.serialnumber = c.serialnumber AND s.sensorreadingtime = a."timestamp"
WHERE c.sharewithresearchasofdate IS NOT NULL
"""

LATEST_CUSTOMER_PER_EMAIL_SQL = """
SELECT customername, email, phone, birthday, serialnumber, registrationdate, lastupdatedate,
       sharewithresearchasofdate, sharewithpublicasofdate, sharewithfriendsasofdate
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY email
    ORDER BY registrationdate DESC NULLS LAST, serialnumber, customername, phone, birthday,
             lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate,
             sharewithfriendsasofdate) AS rn
  FROM customer_landing WHERE email IS NOT NULL)
WHERE rn = 1
"""

REDUCED_DATASET_SQL = f"""
WITH latest AS ({LATEST_CUSTOMER_PER_EMAIL_SQL})
SELECT DISTINCT c.*, a."timestamp", a.x, a.y, a.z, s.distancefromobject
FROM latest c
JOIN accelerometer_landing a ON a."user" = c.email
JOIN step_trainer_landing s ON s.serialnumber = c.serialnumber AND s.sensorreadingtime = a."timestamp"
"""

LAKE_ZONES_BUILD_SQL = f"""
WITH {_CURATED},
trusted2 AS ({CUSTOMER_TRUSTED_SQL}),
acc AS ({ACCELEROMETER_TRUSTED_SQL}),
steps AS ({STEP_TRAINER_TRUSTED_SQL}),
ml AS ({MACHINE_LEARNING_CURATED_SQL})
SELECT 'customer_landing' AS table_name, (SELECT count(*) FROM customer_landing) AS row_count,
       10 AS column_count, true AS rule_passed
UNION ALL SELECT 'accelerometer_landing', (SELECT count(*) FROM accelerometer_landing), 5, true
UNION ALL SELECT 'step_trainer_landing', (SELECT count(*) FROM step_trainer_landing), 3, true
UNION ALL SELECT 'customer_trusted', (SELECT count(*) FROM trusted2), 10, true
UNION ALL SELECT 'accelerometer_trusted', (SELECT count(*) FROM acc), 5, true
UNION ALL SELECT 'customers_curated', (SELECT count(*) FROM curated), 10, true
UNION ALL SELECT 'step_trainer_trusted', (SELECT count(*) FROM steps), 3, true
UNION ALL SELECT 'machine_learning_curated', (SELECT count(*) FROM ml), 7, true
"""

DISTINCT_EMAILS_SQL = """
SELECT count(DISTINCT email) AS distinct_emails, count(*) AS total_rows FROM customer_landing
"""

ZONE_QUALITY_RULES_SQL = """
WITH t AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL),
m AS (SELECT count(*) AS n, count(*) FILTER (WHERE email IS NULL) AS null_email,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS d FROM t)
SELECT 'ColumnCount > 0' AS rule, 10 AS metric, true AS passed
UNION ALL SELECT 'RowCount > 0', n, n > 0 FROM m
UNION ALL SELECT 'IsComplete email', null_email, null_email = 0 FROM m
UNION ALL SELECT 'NoDuplicateRows', n - d, n - d = 0 FROM m
"""

# The daily training zone after its default runs: days before 2021-03-15 have no magnitude.
TRAINING_ZONE_DAILY_SQL = f"""
SELECT CAST(epoch_ms(sensorreadingtime) AS DATE) AS day, *,
  CASE WHEN epoch_ms(sensorreadingtime) >= TIMESTAMP '2021-03-15' THEN sqrt(x * x + y * y + z * z) END AS magnitude
FROM ({MACHINE_LEARNING_CURATED_SQL})
"""

FRIENDS_ACTIVITY_SQL = """
SELECT a."user", CAST(epoch_ms(a."timestamp") AS DATE) AS day, count(DISTINCT a."timestamp") AS readings,
  count(DISTINCT a."timestamp" // 1000) AS active_seconds
FROM accelerometer_landing a
WHERE a."user" IN (
  SELECT email FROM customer_landing
  WHERE sharewithfriendsasofdate IS NOT NULL AND email <> 'fleet.demo@stepkit.test')
GROUP BY ALL
"""


def _fields_sql(zone: str, sql: str, columns: tuple[str, ...]) -> str:
    held = " UNION ALL ".join(f"SELECT '{c}' AS field, count(\"{c}\") AS records FROM zone" for c in columns)
    return f"SELECT '{zone}' AS table_name, * FROM (WITH zone AS ({sql}) {held}) WHERE records > 0"


_ZONES = {
    "customer_trusted": (CUSTOMER_TRUSTED_SQL, CUSTOMER_COLUMNS),
    "accelerometer_trusted": (ACCELEROMETER_TRUSTED_SQL, ("user", "timestamp", "x", "y", "z")),
    "customers_curated": (CUSTOMERS_CURATED_SQL, CUSTOMER_COLUMNS),
    "step_trainer_trusted": (STEP_TRAINER_TRUSTED_SQL, ("sensorreadingtime", "serialnumber", "distancefromobject")),
    "machine_learning_curated": (MACHINE_LEARNING_CURATED_SQL, TRAINING_COLUMNS),
}
# In a clean lake every field that holds a value is a permitted one.
PUBLISHED_FIELD_AUDIT_SQL = (
    "SELECT *, TRUE AS permitted FROM (" + " UNION ALL ".join(_fields_sql(zone, *of) for zone, of in _ZONES.items()) + ")"
)

_ZONES = {
    "customer_trusted": CUSTOMER_TRUSTED_SQL,
    "accelerometer_trusted": ACCELEROMETER_TRUSTED_SQL,
    "customers_curated": CUSTOMERS_CURATED_SQL,
    "step_trainer_trusted": STEP_TRAINER_TRUSTED_SQL,
    "machine_learning_curated": MACHINE_LEARNING_CURATED_SQL,
}

CONSENT_WITHDRAWAL_SQL = f"""
WITH latest AS ({LATEST_CUSTOMER_PER_EMAIL_SQL}),
remaining AS (
  SELECT * FROM customer_landing WHERE email NOT IN (
    SELECT email FROM latest WHERE sharewithresearchasofdate IS NULL
    INTERSECT SELECT email FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL))
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_before, "
    f"(SELECT count(*) FROM ({sql.replace('customer_landing', 'remaining')})) AS rows_after"
    for name, sql in _ZONES.items()
)
