"""Schemas of the raw inputs, staging tables and published tables."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(ddl: str) -> T.StructType:
    """A flat ``StructType`` from ``"name type, ..."`` without needing a running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)

# The 17 columns of a daily event CSV, in file order, all held as text.
EVENT_CSV_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
)
EVENT_CSV_SCHEMA = struct(", ".join(f"{c} string" for c in EVENT_CSV_COLUMNS))

# The eleven columns the serving lookup tables are built from.
CONSOLIDATED_COLUMNS = (
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
)

STAGING_EVENTS_DDL = (
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status int, "
    "ts bigint, userAgent string, userId bigint"
)
STAGING_EVENTS_SCHEMA = struct(STAGING_EVENTS_DDL)

STAGING_SONGS_DDL = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int"
)
STAGING_SONGS_SCHEMA = struct(STAGING_SONGS_DDL)

CUSTOMER_DDL = (
    "customername string, email string, phone string, birthday string, serialnumber string, "
    "registrationdate bigint, lastupdatedate bigint, sharewithresearchasofdate bigint, "
    "sharewithpublicasofdate bigint, sharewithfriendsasofdate bigint"
)
CUSTOMER_SCHEMA = struct(CUSTOMER_DDL)
CUSTOMER_COLUMNS = tuple(CUSTOMER_SCHEMA.fieldNames())

ACCELEROMETER_DDL = "user string, timestamp bigint, x double, y double, z double"
ACCELEROMETER_SCHEMA = struct(ACCELEROMETER_DDL)

STEP_TRAINER_DDL = "sensorreadingtime bigint, serialnumber string, distancefromobject int"
STEP_TRAINER_SCHEMA = struct(STEP_TRAINER_DDL)

SONGPLAYS_DDL = (
    "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, "
    "song_id string, artist_id string, session_id bigint, location string, user_agent string"
)
SONGPLAY_TUPLE = (
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
    "user_agent",
)
USERS_DDL = "user_id bigint, first_name string, last_name string, gender string, level string"
SONGS_DDL = "song_id string, title string, artist_id string, year int, duration double"
ARTISTS_DDL = "artist_id string, name string, location string, latitude double, longitude double"
TIME_DDL = (
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
)

TRAINING_COLUMNS = (
    "sensorreadingtime", "serialnumber", "distancefromobject", "timestamp", "x", "y", "z",
)
