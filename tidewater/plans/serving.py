"""Serving tables: keyed lookup tables answering three fixed questions about listening sessions.

Each table has one row per primary key. When several input rows share a key the
row that arrived last wins, where arrival order is (log file, line number); the
upsert is an aggregate, so replaying a load leaves every table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.keys import upsert_by_key
from tidewater.schemas import CONSOLIDATED_COLUMNS

ARRIVAL = ("log_file", "line_no")


def consolidate_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events that name an artist, reduced to the eleven lookup columns.

    Rows whose artist is null or the empty string are dropped; ``page`` is not
    tested and text is kept exactly. ``keep`` names extra columns to carry along
    (such as the arrival order).
    """
    named = events.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))
    return named.select(*CONSOLIDATED_COLUMNS, *keep)


def _keyed(rows: DataFrame, key: list[str], values: dict[str, F.Column], current: DataFrame | None) -> DataFrame:
    batch = rows.select(*[F.col(k) for k in key], *[v.alias(n) for n, v in values.items()], *ARRIVAL)
    return upsert_by_key(current, batch, key, list(ARRIVAL))


def session_items(rows: DataFrame) -> DataFrame:
    """Consolidated events as rows of the session-item table, with their arrival order."""
    song = [F.col("song").alias("song_title"), F.col("length").cast("float").alias("song_length")]
    return rows.select("sessionId", "itemInSession", "artist", *song, *ARRIVAL)


def session_item_history(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Artist, title and length (32-bit float) per (sessionId, itemInSession).

    ``rows`` are consolidated events with their arrival order; rows with a null key
    are rejected. ``current`` is an existing table to upsert into.
    """
    table = _keyed(
        rows,
        ["sessionId", "itemInSession"],
        {
            "artist": F.col("artist"),
            "song_title": F.col("song"),
            "song_length": F.col("length").cast("float"),
        },
        current,
    )
    return table.select("sessionId", "itemInSession", "artist", "song_title", "song_length")


def user_session_history(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Artist, title and listener name per (userId, sessionId, itemInSession)."""
    table = _keyed(
        rows,
        ["userId", "sessionId", "itemInSession"],
        {
            "artist": F.col("artist"),
            "song_title": F.col("song"),
            "firstName": F.col("firstName"),
            "lastName": F.col("lastName"),
        },
        current,
    )
    return table.select(
        "userId", "sessionId", "itemInSession", "artist", "song_title", "firstName", "lastName"
    )


def song_listeners(rows: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Listener names per (song_title, userId); repeat listens collapse."""
    named = rows.withColumn("song_title", F.col("song"))
    table = _keyed(
        named,
        ["song_title", "userId"],
        {"firstName": F.col("firstName"), "lastName": F.col("lastName")},
        current,
    )
    return table.select("song_title", "userId", "firstName", "lastName")


def lookup_session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Full-key lookup: artist, title and length at one item of one session (at most one row)."""
    return table.where(
        (F.col("sessionId") == F.lit(session_id).cast("long"))
        & (F.col("itemInSession") == F.lit(item_in_session).cast("int"))
    ).select("artist", "song_title", "song_length")


def lookup_user_session(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Partition lookup: one user's items of one session, in item order."""
    return (
        table.where(
            (F.col("userId") == F.lit(user_id).cast("long"))
            & (F.col("sessionId") == F.lit(session_id).cast("long"))
        )
        .orderBy("itemInSession")
        .select("itemInSession", "artist", "song_title", "firstName", "lastName")
    )


def lookup_song_listeners(table: DataFrame, title: str) -> DataFrame:
    """Partition lookup: every listener of one exact title, in user id order."""
    return (
        table.where(F.col("song_title") == F.lit(title))
        .orderBy("userId")
        .select("userId", "firstName", "lastName")
    )
