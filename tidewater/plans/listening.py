"""Reports on listeners and songs from the event log: subscriptions, profiles, charts and load.

Events of one user are put in order hour by hour first, and only a summary of each hour
is put in order per user. So a user with a large share of all events is spread over many
tasks. A log line that was delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.functions import epoch_ms_to_date, epoch_ms_to_timestamp
from tidewater.plans.warehouse import PLAY_PAGE, latest_user_level, song_plays, unmatched_plays

HOUR_MS = 3_600_000
HOUR_SECONDS = 3600


def log_lines(events: DataFrame, *columns: Column) -> DataFrame:
    """The given columns of each log line, once for each line."""
    return events.select("log_file", "line_no", *columns).distinct()


def _with_runs(df: DataFrame, order: WindowSpec, name: str) -> DataFrame:
    """Number the runs of equal ``level`` in the order given, from 1."""
    starts = F.coalesce(F.lag("level").over(order) != F.col("level"), F.lit(True)).cast("int")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_starts", starts).withColumn(name, F.sum("_starts").over(so_far).cast("int"))


def subscription_periods(events: DataFrame) -> DataFrame:
    """Each listener's unbroken stretches at one level, with their times and song plays.

    Events are ordered by time, then log file and line, so a line that arrives late counts
    where it belongs. Events at other levels than free and paid are left out.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("level").isin("free", "paid"))
    played = F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False)).cast("long")
    lines = log_lines(known, F.col("userId").cast("long").alias("user_id"), F.col("ts"), F.col("level"), played.alias("played"))
    by_hour = lines.withColumn("hour", F.floor(F.col("ts") / HOUR_MS))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("ts", "log_file", "line_no")
    runs = _with_runs(by_hour, in_hour, "run").groupBy("user_id", "hour", "run", "level").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("played").alias("plays")
    )
    of_user = Window.partitionBy("user_id").orderBy("hour", "run")
    return _with_runs(runs, of_user, "period_no").groupBy("user_id", "period_no", "level").agg(
        epoch_ms_to_timestamp(F.min("first")).alias("start_time"),
        epoch_ms_to_timestamp(F.max("last")).alias("end_time"),
        F.sum("plays").alias("plays"),
    )


def subscription_cohorts(events: DataFrame) -> DataFrame:
    """Listeners of each registration month, and how many upgraded, downgraded or cancelled.

    Neighbouring periods differ in level, so a later period at the paid level is an upgrade
    and one at the free level a downgrade.
    """
    users = events.where(F.col("userId").isNotNull()).groupBy(F.col("userId").cast("long").alias("user_id")).agg(
        F.trunc(epoch_ms_to_date(F.floor(F.min("registration"))), "month").alias("registration_month"),
        F.coalesce(F.bool_or(F.col("auth") == "Cancelled"), F.lit(False)).alias("has_cancelled"),
    )
    changes = subscription_periods(events).where("period_no > 1").groupBy("user_id").agg(
        F.bool_or(F.col("level") == "paid").alias("has_upgraded"), F.bool_or(F.col("level") == "free").alias("has_downgraded")
    )
    return users.join(changes, "user_id", "left").groupBy("registration_month").agg(
        F.count("*").alias("listeners"),
        F.count_if("has_upgraded").alias("upgraded"),
        F.count_if("has_downgraded").alias("downgraded"),
        F.count_if("has_cancelled").alias("cancelled"),
    )


def listener_profiles(events: DataFrame) -> DataFrame:
    """One row per listener: name and level, registration, activity and most played artist."""
    known = events.where(F.col("userId").isNotNull())
    user = F.col("userId").cast("long").alias("user_id")
    active = known.groupBy(user).agg(
        epoch_ms_to_timestamp(F.floor(F.min("registration"))).alias("registered_at"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_event"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_event"),
        F.countDistinct("sessionId").alias("sessions"),
    )
    per_artist = log_lines(song_plays(known), user, F.col("artist")).groupBy("user_id", "artist").agg(F.count("*").alias("n"))
    favourite = F.min(F.when(F.col("artist") != "", F.struct((-F.col("n")).alias("rank"), F.col("artist"))))
    played = per_artist.groupBy("user_id").agg(F.sum("n").alias("plays"), favourite["artist"].alias("top_artist"))
    return (
        latest_user_level(events)
        .join(active, "user_id")
        .join(played, "user_id", "left")
        .select(
            "user_id", "first_name", "last_name", "gender", "level", "registered_at", "first_event", "last_event",
            "sessions", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"), "top_artist",
        )
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """The most songs in progress in any one second of each clock hour, and the first such second.

    A song starts in the second of its event and lasts its length, rounded up. Starts and
    ends are summed per second before they are put in order, so an hour has at most 3600
    rows however many songs play in it. Plays without a finite length are left out.
    """
    timed = song_plays(events).where((F.col("length") > 0) & (F.col("length") < F.lit(float("inf"))))
    plays = log_lines(timed, F.floor(F.col("ts") / 1000).alias("start"), F.ceil("length").alias("seconds"))
    spans = plays.select("start", (F.col("start") + F.col("seconds")).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR_SECONDS), F.floor((F.col("end") - 1) / HOUR_SECONDS))
    in_hours = spans.select("start", "end", F.explode(hours).alias("hour"))
    begins = F.struct(F.greatest("start", F.col("hour") * HOUR_SECONDS).alias("second"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"))
    changes = in_hours.select("hour", F.inline(F.array(begins, ends))).where(F.col("second") < (F.col("hour") + 1) * HOUR_SECONDS)
    per_second = changes.groupBy("hour", "second").agg(F.sum("change").alias("change"))
    playing = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    peaks = per_second.withColumn("playing", playing).groupBy("hour").agg(
        F.max(F.struct("playing", (-F.col("second")).alias("earliest"))).alias("peak")
    )
    return peaks.select(
        epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"),
        F.col("peak.playing").alias("peak_plays"),
        epoch_ms_to_timestamp(-F.col("peak.earliest") * 1000).alias("peak_time"),
    )


def weekly_song_chart(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and rank of every song in each week from Monday, beside its rank the week before.

    ``plays`` are rows of the songplays fact. Songs with equal counts share a rank, so ranks
    are worked out over the distinct counts of a week, which are few, and not over its songs.
    """
    week = F.trunc(F.to_date("start_time"), "week").alias("week_start")
    counts = plays.groupBy(week, "song_id").agg(F.count("*").alias("play_count"))
    above = Window.partitionBy("week_start").orderBy(F.desc("play_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("week_start", "play_count").agg(F.count("*").alias("songs")).select(
        "week_start", "play_count", (F.coalesce(F.sum("songs").over(above), F.lit(0)) + 1).cast("int").alias("play_rank")
    )
    of_song = Window.partitionBy("song_id").orderBy("week_start")
    week_before = F.lag("week_start").over(of_song) == F.date_sub("week_start", 7)
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return (
        counts.join(ranks, ["week_start", "play_count"])
        .withColumn("previous_rank", F.when(week_before, F.lag("play_rank").over(of_song)))
        .join(titles, "song_id")
        .select("week_start", "song_id", "title", "play_count", "play_rank", "previous_rank")
    )


def catalog_match_candidates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Catalog songs for unmatched plays whose title and artist differ only in case or outer blanks."""
    plain = lambda name: F.lower(F.trim(name))
    missing = unmatched_plays(events, songs).where("song is not null and artist is not null")
    catalog = songs.select(plain("title").alias("_title"), plain("artist_name").alias("_name"), "song_id", "artist_id").distinct()
    same = (plain("song") == F.col("_title")) & (plain("artist") == F.col("_name"))
    return missing.join(catalog, same).select("song", "artist", "song_id", "artist_id", "play_count")
