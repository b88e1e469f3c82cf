"""What listeners do with songs: reactions, songs that go together, and who keeps listening.

A session, user or song may hold a large share of all events. Each report therefore sums
up small parts of it first (a range of a session's items, a pair of song groups, a week)
and puts only those sums in order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import epoch_ms_to_date
from tidewater.operators.ids import with_surrogate_key
from tidewater.plans.listening import log_lines
from tidewater.plans.warehouse import PLAY_PAGE, song_plays
from tidewater.session import fresh_dir

#: Pages on which listeners react to a song, and the columns that count them.
REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}
#: Items of a session that are put in order by one task.
ITEM_RANGE = 1000
#: Songs of a session that are paired with each other by one task.
SONG_GROUP = 256
#: Pairs of songs that are made and first counted by one task.
PAIRS_PER_TASK = 500_000


def song_feedback(events: DataFrame) -> DataFrame:
    """Plays of each (song, artist), and the reactions to them.

    A reaction belongs to the last play before it in its session, by item number; of plays
    that share the item, to the one logged last. Reactions before any play are left out.
    Titles and names are compared exactly; plays without them form a group of their own.
    """
    known = events.where(F.col("page").isin(PLAY_PAGE, *REACTIONS))
    lines = log_lines(known, *map(F.col, ["sessionId", "itemInSession", "page", "song", "artist"]))
    play = F.when(F.col("page") == PLAY_PAGE, F.struct("log_file", "line_no", "song", "artist"))
    tallies = {name: F.count_if(F.col("page") == page).alias(name) for page, name in REACTIONS.items()}
    part = F.floor(F.col("itemInSession") / ITEM_RANGE).alias("part")
    items = lines.where("sessionId is not null and itemInSession is not null").groupBy("sessionId", part, "itemInSession").agg(
        F.max(play).alias("play"), *tallies.values()
    )
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    in_part = earlier(Window.partitionBy("sessionId", "part").orderBy("itemInSession"))
    of_session = earlier(Window.partitionBy("sessionId").orderBy("part"))
    before = items.groupBy("sessionId", "part").agg(
        F.max(F.when(F.col("play").isNotNull(), F.struct("itemInSession", "play")))["play"].alias("last_play")
    ).select("sessionId", "part", F.last("last_play", ignorenulls=True).over(of_session).alias("play_before"))
    reacted = (
        items.withColumn("play", F.last("play", ignorenulls=True).over(in_part))
        .where(" + ".join(tallies) + " > 0")
        .join(before, ["sessionId", "part"])
        .withColumn("play", F.coalesce("play", "play_before"))
        .where("play is not null")
        .select("play.song", "play.artist", F.lit(0).alias("plays"), *tallies)
    )
    played = lines.where(F.col("page") == PLAY_PAGE).select("song", "artist", F.lit(1).alias("plays"), *[F.lit(0).alias(n) for n in tallies])
    return played.unionByName(reacted).groupBy("song", "artist").agg(*[F.sum(n).alias(n) for n in ["plays", *tallies]])


def song_companions(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs most often played in the same sessions as each song.

    ``plays`` are rows of the songplays fact. Songs with equal counts are ranked by id. The
    songs of a long session are dealt into groups, and each pair of groups is matched on its
    own, so that no task holds all pairs of a session. Pairs by far outnumber plays, so they are
    counted and ranked by small song numbers, which follow the order of the ids, and the number
    of tasks that make them follows the number of pairs, not the size of the plays.
    """
    spark, path = plays.sparkSession, fresh_dir(plays.sparkSession, "session-songs")
    plays.where("session_id is not null and song_id is not null").select("session_id", "song_id").distinct().write.parquet(path)
    played = spark.read.parquet(path)
    played.groupBy("session_id").agg(F.count("*").alias("size")).write.parquet(counted := fresh_dir(spark, "session-sizes"))
    sizes = spark.read.parquet(counted)
    made = sizes.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    tasks = max(1, math.ceil(made / PAIRS_PER_TASK))
    numbers = with_surrogate_key(played.select("song_id").distinct(), "song_no", order=["song_id"])
    songs = played.join(numbers, "song_id").select("session_id", F.col("song_no").cast("int"))
    groups = sizes.select("session_id", F.ceil(F.col("size") / SONG_GROUP).cast("int").alias("groups")).where("groups > 0")
    dealt = songs.join(groups, "session_id").withColumn("own", F.pmod(F.hash("song_no"), "groups"))
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select("session_id", F.col("own").alias("a"), other.alias("b"), F.col("song_no").alias("first"))
    right = dealt.select("session_id", other.alias("a"), F.col("own").alias("b"), F.col("song_no").alias("second"))
    keys = ["session_id", "a", "b"]
    pairs = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys).hint("merge"), keys).where("first < second")
    together = pairs.groupBy("first", "second").agg(F.count("*").alias("sessions_together"))
    both_ways = F.inline(F.array(
        F.struct(F.col("first").alias("song"), F.col("second").alias("companion")),
        F.struct(F.col("second").alias("song"), F.col("first").alias("companion")),
    ))
    best = Window.partitionBy("song").orderBy(F.desc("sessions_together"), "companion")
    ranked = together.select("sessions_together", both_ways).withColumn("companion_rank", F.row_number().over(best))
    named = lambda number, name: numbers.select(F.col("song_no").cast("int").alias(number), F.col("song_id").alias(name))
    listed = ranked.where(F.col("companion_rank") <= k).join(named("companion", "companion_id"), "companion")
    return listed.join(named("song", "song_id"), "song").select("song_id", "companion_rank", "companion_id", "sessions_together")


def listener_retention(events: DataFrame) -> DataFrame:
    """How many of the listeners who first played a song in a week play songs in each later week.

    Weeks start on Monday, in UTC. Users are first reduced to the weeks in which they listened.
    """
    week = F.trunc(epoch_ms_to_date("ts"), "week").alias("week")
    weeks = song_plays(events).where("userId is not null and ts is not null").select("userId", week).distinct()
    started = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = started.groupBy("cohort_week", later).agg(F.count("*").alias("listeners"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", size.alias("cohort_size"), "listeners")
