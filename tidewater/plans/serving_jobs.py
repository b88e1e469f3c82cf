"""Runnable serving jobs over the event log table in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import serving
from tidewater.plans.serving import ARRIVAL
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import write_with_layout
from tidewater.sinks.keyed import lookup_keyed, upsert_keyed, write_keyed
from tidewater.sources.tables import read_parquet_table

SERVING_DB = "serving"


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return serving.consolidate_events(read_parquet_table(spark, root, "listen_events"), keep=ARRIVAL)


def consolidate_events(spark: SparkSession, root: str) -> DataFrame:
    """Logged events that name an artist, as the eleven lookup columns."""
    return serving.consolidate_events(read_parquet_table(spark, root, "listen_events"))


def session_item_history(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the session-item table, bucketed and sorted by (session, item).

    The upsert aggregate already hash-partitions rows by (session, item), the
    bucket key, so the write adds no shuffle and a full-key lookup reads one bucket.
    """
    table = serving.session_item_history(_rows(spark, root))
    return write_with_layout(
        table, SERVING_DB, "session_item_history", fresh_dir(spark, "session_item_history"),
        style="key", key=["sessionId", "itemInSession"], sort_by=["sessionId", "itemInSession"],
        prepartitioned=True,
    )


def user_session_history(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the user-session table, bucketed by (user, session), ordered by item."""
    table = serving.user_session_history(_rows(spark, root))
    return write_with_layout(
        table, SERVING_DB, "user_session_history", fresh_dir(spark, "user_session_history"),
        style="key", key=["userId", "sessionId"], sort_by=["userId", "sessionId", "itemInSession"],
    )


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The song-listeners table, one row per (title, user)."""
    return serving.song_listeners(_rows(spark, root))


def _first_row(rows: DataFrame, *required: str) -> Row | None:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond).orderBy(*ARRIVAL).select(*required).first()


def lookup_session_item(
    spark: SparkSession, root: str, session_id: int | None = None, item_in_session: int | None = None
) -> DataFrame:
    """Artist, title and length at one item of one session.

    Without parameters the key of the earliest consolidated row is looked up.
    """
    rows = _rows(spark, root)
    if session_id is None or item_in_session is None:
        first = _first_row(rows, "sessionId", "itemInSession")
        session_id, item_in_session = (first[0], first[1]) if first else (-1, -1)
    return serving.lookup_session_item(serving.session_item_history(rows), session_id, item_in_session)


def lookup_user_session(
    spark: SparkSession, root: str, user_id: int | None = None, session_id: int | None = None
) -> DataFrame:
    """One user's songs in one session, in item order.

    Without parameters the user and session of the earliest consolidated row with a
    user are looked up.
    """
    rows = _rows(spark, root)
    if user_id is None or session_id is None:
        first = _first_row(rows, "userId", "sessionId", "itemInSession")
        user_id, session_id = (first[0], first[1]) if first else (-1, -1)
    return serving.lookup_user_session(serving.user_session_history(rows), user_id, session_id)


def lookup_song_listeners(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Every listener of one title, in user id order.

    Without a title the song of the earliest consolidated row with a user is used.
    """
    rows = _rows(spark, root)
    if title is None:
        first = _first_row(rows, "song", "userId")
        title = first[0] if first else ""
    return serving.lookup_song_listeners(serving.song_listeners(rows), title)


def session_item_upsert(spark: SparkSession, root: str, cutoff: str = "2021-03-15") -> DataFrame:
    """Upsert the rows of log files dated after ``cutoff`` into a table built from the rest.

    The current table is built and stored from files dated on or before the cutoff;
    the later files form the batch. Only the parts of the table that hold its keys are
    rewritten, and a replay changes nothing. Returns the stored table.
    """
    rows = _rows(spark, root)
    day = F.regexp_extract(F.col("log_file"), r"(\d{4}-\d{2}-\d{2})", 1)
    current = serving.session_item_history(rows.where(day <= F.lit(cutoff)))
    write_keyed(current, SERVING_DB, "session_item_upsert", ["sessionId", "itemInSession"])
    batch = serving.session_items(rows.where(day > F.lit(cutoff)))
    return upsert_keyed(batch, SERVING_DB, "session_item_upsert", ARRIVAL)


def departures(events: DataFrame) -> DataFrame:
    """The sessions in which a user cancelled or downgraded: (userId, sessionId)."""
    left = (F.col("auth") == "Cancelled") | (F.col("page") == "Submit Downgrade")
    return events.where(F.col("userId").isNotNull() & left).select("userId", "sessionId")


def departure_session_songs(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """The songs of many user sessions at once, from the stored lookup table.

    ``keys`` has (userId, sessionId), by default of the sessions in which someone cancelled or
    downgraded. Only the parts of the table that hold these keys are read.
    """
    write_keyed(serving.user_session_history(_rows(spark, root)), SERVING_DB, "user_session_songs", ["userId", "sessionId"])
    wanted = departures(read_parquet_table(spark, root, "listen_events")) if keys is None else keys
    return lookup_keyed(spark, SERVING_DB, "user_session_songs", wanted)
