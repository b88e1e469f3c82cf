"""Analytics over the songplays star.

Each report counts fact rows, so the fact is aggregated to the join key first and
only those per-key counts are joined to a dimension. A dimension with several rows
for one key still multiplies the count exactly as a row-level join would, but the
join sees one row per key instead of one per play, and a hot key is combined
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import rounded_ratio
from tidewater.operators.topk import top_k


def _plays_per(plays: DataFrame, *keys: str) -> DataFrame:
    return plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def _summed(df: DataFrame, keys: list[str], name: str = "play_count") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("_n").cast("long").alias(name))


def top_songs(plays: DataFrame, songs: DataFrame, k: int | None = 5) -> DataFrame:
    """``play_count`` per title, most played first, ties by title; ``k=None`` gives all."""
    per_song = _plays_per(plays, "song_id").join(songs.select("song_id", "title"), "song_id")
    return top_k(_summed(per_song, ["title"]), "play_count", k, tie_break=["title"])


def top_songs_by_artist(
    plays: DataFrame, songs: DataFrame, artists: DataFrame, k: int | None = 5
) -> DataFrame:
    """``play_count`` per (title, artist name); artists join on the fact's artist id."""
    per_pair = (
        _plays_per(plays, "song_id", "artist_id")
        .join(songs.select("song_id", "title"), "song_id")
        .join(artists.select("artist_id", "name"), "artist_id")
    )
    return top_k(_summed(per_pair, ["title", "name"]), "play_count", k, tie_break=["title", "name"])


def _plays_per_hour(plays: DataFrame, time: DataFrame) -> DataFrame:
    per_second = _plays_per(plays, "start_time").join(time.select("start_time", "hour"), "start_time")
    return _summed(per_second, ["hour"])


def peak_hours(plays: DataFrame, time: DataFrame, k: int | None = 5) -> DataFrame:
    """Plays per hour of day, busiest first, ties by hour; ``k=24`` lists every hour with plays."""
    return top_k(_plays_per_hour(plays, time), "play_count", k, tie_break=["hour"])


def plays_by_hour(plays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays per hour of day in clock order; hours without plays are absent."""
    return _plays_per_hour(plays, time).orderBy("hour")


def plays_by_user_level(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Plays per users-dimension ``level``; a user with rows at both levels counts under both."""
    per_user = _plays_per(plays, "user_id").join(users.select("user_id", "level"), "user_id")
    return _summed(per_user, ["level"])


def plays_by_user_level_between(
    plays: DataFrame, users: DataFrame, start: str | Column, end: str | Column
) -> DataFrame:
    """As ``plays_by_user_level`` for plays with ``start <= start_time <= end``."""
    lo = F.lit(start).cast("timestamp_ntz") if isinstance(start, str) else start
    hi = F.lit(end).cast("timestamp_ntz") if isinstance(end, str) else end
    return plays_by_user_level(plays.where(F.col("start_time").between(lo, hi)), users)


def level_engagement(plays: DataFrame) -> DataFrame:
    """Per fact ``level``: distinct listeners, plays and plays per listener to two places."""
    return plays.groupBy("level").agg(
        F.countDistinct("user_id").alias("user_count"),
        F.count(F.lit(1)).alias("total_plays"),
    ).select(
        "level",
        "user_count",
        "total_plays",
        rounded_ratio("total_plays", "user_count", 2).alias("avg_plays_per_user"),
    )


def most_active_users(plays: DataFrame, users: DataFrame, k: int | None = 10) -> DataFrame:
    """The ``k`` busiest (user, name, level) groups of the users dimension; the id is not returned."""
    per_user = _plays_per(plays, "user_id").join(
        users.select("user_id", "first_name", "last_name", "level"), "user_id"
    )
    grouped = _summed(per_user, ["user_id", "first_name", "last_name", "level"])
    ranked = top_k(grouped, "play_count", k, tie_break=["user_id", "level", "first_name", "last_name"])
    return ranked.select("first_name", "last_name", "level", "play_count")


def plays_by_weekday(plays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays and distinct listeners per weekday number (0 Sunday), in weekday order."""
    per_second_user = _plays_per(plays, "start_time", "user_id").join(
        time.select("start_time", "weekday"), "start_time"
    )
    return (
        per_second_user.groupBy("weekday")
        .agg(
            F.sum("_n").cast("long").alias("total_plays"),
            F.countDistinct("user_id").alias("unique_users"),
        )
        .orderBy("weekday")
    )
