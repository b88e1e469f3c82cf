"""The songplays star: one fact and four dimensions built from the event log and song catalog.

Inputs follow the staging layout: ``events`` has the event-log columns (``page``,
``ts``, ``userId``, ``song``, ``artist`` ...) and ``songs`` the catalog columns
(``song_id``, ``title``, ``artist_id``, ``artist_name`` ...).

Dimensions are whole-row distinct, so a user seen at two levels or an artist with
two locations has several rows. That is deliberate: the declared keys are not
enforced, and downstream counts fan out accordingly.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import calendar_parts, epoch_ms_to_timestamp, weekday_name, weekday_number
from tidewater.operators.ids import with_surrogate_key
from tidewater.operators.joins import salted_join
from tidewater.schemas import SONGPLAY_TUPLE

PLAY_PAGE = "NextSong"


def song_plays(events: DataFrame) -> DataFrame:
    """Events that are song plays (``page`` exactly ``NextSong``)."""
    return events.where(F.col("page") == PLAY_PAGE)


def events_between(events: DataFrame, start: str, end: str) -> DataFrame:
    """Events whose second may lie in a zoneless time range, tested on ``ts`` so that the scan can skip the rest."""
    first, last = (datetime.fromisoformat(t).replace(tzinfo=timezone.utc).timestamp() for t in (start, end))
    return events.where((F.col("ts") >= math.floor(first) * 1000) & (F.col("ts") < (math.floor(last) + 1) * 1000))


def songplay_tuple(joined: DataFrame, *extra: Column) -> DataFrame:
    """The songplay columns of a play joined to its catalog row, plus any ``extra`` columns."""
    return joined.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").cast("long").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").cast("long").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        *extra,
    )


def songplay_matches(events: DataFrame, songs: DataFrame, guards: bool = True) -> DataFrame:
    """Plays joined to every catalog row with ``title = song`` and ``artist_name = artist``.

    Text is compared exactly. With ``guards`` plays with a null user and catalog rows
    with a null song or artist id are dropped before the join, where the filters
    reach the scans. No de-duplication: repeated log rows and repeated catalog rows
    multiply.
    """
    plays = song_plays(events)
    cat = songs.select("title", "artist_name", "song_id", "artist_id")
    if guards:
        plays = plays.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        cat = cat.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    joined = plays.join(
        cat, (plays["song"] == cat["title"]) & (plays["artist"] == cat["artist_name"]), "inner"
    )
    return songplay_tuple(joined)


def _match(plays: DataFrame, cat: DataFrame, salt_buckets: int | None) -> DataFrame:
    if salt_buckets:
        return salted_join(plays, cat, [("song", "title"), ("artist", "artist_name")], salt_buckets)
    return plays.join(cat, (plays["song"] == cat["title"]) & (plays["artist"] == cat["artist_name"]), "inner")


def songplay_rows(
    events: DataFrame, songs: DataFrame, spread: int | None = None, salt_buckets: int | None = None
) -> DataFrame:
    """Distinct songplay tuples of guarded matches (the fact without its id).

    Because the result is distinct over the tuple, the catalog side is reduced to
    distinct (title, artist name, song id, artist id) before the join: repeated
    catalog files cannot change the result, only inflate the join. With ``spread``
    the tuples are hash-partitioned on ``start_time`` into that many partitions
    before de-duplication; equal tuples share a start time, so that one shuffle
    serves both the de-duplication and a table bucketed by start time. With
    ``salt_buckets`` the play-to-catalog join is salted, so a hit song's plays are
    spread over that many partitions even where the catalog is too large to
    broadcast and adaptive skew handling is off.
    """
    plays = song_plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    cat = (
        songs.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .select("title", "artist_name", "song_id", "artist_id")
        .distinct()
    )
    joined = _match(plays, cat, salt_buckets)
    tuples = songplay_tuple(joined)
    if spread:
        tuples = tuples.repartition(spread, "start_time")
    return tuples.distinct()


def fact_songplays(
    events: DataFrame, songs: DataFrame, start: int = 0, spread: int | None = None
) -> DataFrame:
    """The songplays fact: distinct guarded play tuples with ``songplay_id`` from ``start``.

    ``spread`` lays the rows out hash-partitioned by start time (see ``songplay_rows``).
    """
    return with_surrogate_key(songplay_rows(events, songs, spread), "songplay_id", start=start).select(
        "songplay_id", *SONGPLAY_TUPLE
    )


def dim_users(events: DataFrame, plays_only: bool = False) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) with a non-null user id.

    With ``plays_only`` only song-play events count, leaving out users who never played.
    """
    src = song_plays(events) if plays_only else events
    return (
        src.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").cast("long").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) with a non-null song id."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", F.col("year").cast("int"), F.col("duration").cast("double"))
        .distinct()
    )


def dim_artists(songs: DataFrame, require_id: bool = True) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude); empty locations stay empty."""
    src = songs.where(F.col("artist_id").isNotNull()) if require_id else songs
    return src.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("double").alias("latitude"),
        F.col("artist_longitude").cast("double").alias("longitude"),
    ).distinct()


def dim_time(events: DataFrame, weekday: str = "number") -> DataFrame:
    """Each distinct event second of all events with its calendar parts.

    ``weekday='number'`` gives 0 (Sunday) to 6 (Saturday); ``'name'`` gives the
    English day name padded to nine characters. Seconds are de-duplicated before
    the calendar parts are computed, so the parts run once per second.
    """
    seconds = (
        events.where(F.col("ts").isNotNull())
        .select(epoch_ms_to_timestamp("ts").alias("start_time"))
        .distinct()
    )
    parts = calendar_parts("start_time")
    wd = weekday_number("start_time") if weekday == "number" else weekday_name("start_time")
    return seconds.select("start_time", *[v.alias(k) for k, v in parts.items()], wd.alias("weekday"))


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per (song, artist) that match no catalog row, repeats counted, nulls grouped.

    A play with a null song or artist can match nothing. The catalog is reduced to
    its distinct (title, artist name) pairs and the anti-join runs on those.
    """
    plays = song_plays(events).select("song", "artist")
    names = songs.select("title", "artist_name").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull()
    ).distinct()
    per_pair = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("play_count"))
    return per_pair.join(
        names,
        (per_pair["song"] == names["title"]) & (per_pair["artist"] == names["artist_name"]),
        "left_anti",
    )


def latest_user_level(events: DataFrame) -> DataFrame:
    """One row per user with name, gender and level of the user's latest logged event.

    Latest is the greatest ``ts``, then the greatest (log_file, line_no).
    """
    ordered = F.struct(
        F.col("ts"), F.col("log_file"), F.col("line_no"),
        F.col("firstName"), F.col("lastName"), F.col("gender"), F.col("level"),
    )
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").cast("long").alias("user_id"))
        .agg(F.max(ordered).alias("_l"))
        .select(
            "user_id",
            F.col("_l.firstName").alias("first_name"),
            F.col("_l.lastName").alias("last_name"),
            F.col("_l.gender").alias("gender"),
            F.col("_l.level").alias("level"),
        )
    )
