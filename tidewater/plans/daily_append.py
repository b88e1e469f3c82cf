"""Daily appends to the songplays fact, continuing surrogate ids after the current maximum.

A day's batch is the set of log rows that arrived in that day's file (late rows
belong to the file they arrived in). Its distinct songplay tuples that the fact
does not hold yet are appended with ids above every existing id, so ids of an
earlier batch are always below those of a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ids import with_surrogate_key, with_surrogate_key_counted
from tidewater.plans import warehouse
from tidewater.schemas import SONGPLAY_TUPLE, SONGPLAYS_DDL, struct
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import guard_not_null, reset_tables, write_with_layout
from tidewater.sources.tables import read_parquet_table

LOG_DATE = r"(\d{4}-\d{2}-\d{2})"


def log_date(col: str = "log_file") -> Column:
    """The ``YYYY-MM-DD`` date in a log file name."""
    return F.regexp_extract(F.col(col), LOG_DATE, 1)


def _same_tuple(left: DataFrame, right: DataFrame) -> Column:
    cond = F.lit(True)
    for c in SONGPLAY_TUPLE:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def new_songplays(fact: DataFrame, rows: DataFrame, bounds: tuple | None = None) -> DataFrame:
    """Songplay tuples of ``rows`` (already distinct) that ``fact`` does not hold yet.

    Only fact rows inside the batch's start-time range can match, so the anti-join reads
    that slice of the fact rather than all of it. A caller who knows which rows the fact may
    hold gives their range as ``bounds``, or two nulls when it can hold none of them.
    """
    if bounds is None:
        bounds = tuple(rows.agg(F.min("start_time"), F.max("start_time")).first())
        if bounds[0] is None:
            return rows.limit(0)
    if bounds[0] is None:
        return rows
    # As text, since a plain literal would be shifted by the session's time zone.
    first, last = (F.lit(str(b)).cast("timestamp_ntz") for b in bounds)
    existing = fact.where(F.col("start_time").between(first, last))
    existing = existing.select(*SONGPLAY_TUPLE)
    return rows.join(existing, _same_tuple(rows, existing), "left_anti")


def append_rows(
    spark: SparkSession, name: str, rows: DataFrame, bounds: tuple | None = None, start: int | None = None
) -> int:
    """Append the new tuples of ``rows`` to the fact ``name`` with ids after its current maximum.

    ``start`` is the next free id when the caller already knows it. A null start
    time or user id fails the append before anything is written. Returns the
    next free id.
    """
    fact = spark.table(name)
    fresh = new_songplays(fact, rows, bounds)
    if start is None:
        top = fact.agg(F.max("songplay_id").alias("m")).first()["m"]
        start = 0 if top is None else int(top) + 1
    with_ids, added = with_surrogate_key_counted(fresh, "songplay_id", start=start)
    guarded = guard_not_null(with_ids.select("songplay_id", *SONGPLAY_TUPLE), ["start_time", "user_id"], name)
    guarded.write.insertInto(name)
    return start + added


def append_songplays(
    spark: SparkSession, database: str, table: str, batch_events: DataFrame, songs: DataFrame
) -> None:
    """Append one day's log rows to ``database.table`` as new songplay tuples."""
    append_rows(spark, f"{database}.{table}", warehouse.songplay_rows(batch_events, songs))


def songplay_rows_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct (songplay tuple, log day) pairs: every day whose file produces the tuple."""
    plays = warehouse.song_plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    cat = (
        songs.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .select("title", "artist_name", "song_id", "artist_id")
        .distinct()
    )
    joined = plays.join(cat, (plays["song"] == cat["title"]) & (plays["artist"] == cat["artist_name"]))
    return warehouse.songplay_tuple(joined, log_date().alias("day")).distinct()


def days_with_repeats(rows: DataFrame) -> DataFrame:
    """Every ``day`` of ``rows`` and the start times between which it repeats tuples of earlier days.

    The times are null for a day that repeats none. Tuples are compared by their hash, since
    a chance match only makes the range wider.
    """
    hashed = rows.select("day", "start_time", F.xxhash64(*SONGPLAY_TUPLE).alias("tuple"))
    repeated = F.col("day") > F.min("day").over(Window.partitionBy("tuple"))
    at = hashed.select("day", F.when(repeated, F.col("start_time")).alias("at"))
    return at.groupBy("day").agg(F.min("at").alias("first"), F.max("at").alias("last"))


def songplays_by_day(
    spark: SparkSession, events: DataFrame, songs: DataFrame, database: str = "warehouse",
    table: str = "songplays_daily",
) -> DataFrame:
    """Create an empty fact and append the batches of ``events`` in log-file date order.

    The log is matched to the catalog once and stored by the day of its file; every daily
    append then reads that day's matched tuples only. Late rows spread a day's tuples over many
    earlier days, but the fact can hold only those that an earlier file produced too, so an
    append is compared only with the part of the fact in which these lie.
    """
    reset_tables(spark, database, [table])
    empty = spark.createDataFrame([], struct(SONGPLAYS_DDL))
    write_with_layout(empty, database, table, fresh_dir(spark, table), style="even", buckets=1)
    matched, path = songplay_rows_by_day(events, songs), fresh_dir(spark, "songplays_by_day")
    matched.write.partitionBy("day").parquet(path)
    staged = spark.read.schema(matched.schema).parquet(path)
    next_id = 0
    for day, lo, hi in days_with_repeats(staged).orderBy("day").collect():
        batch = staged.where(F.col("day") == F.lit(day)).select(*SONGPLAY_TUPLE)  # distinct since it was stored
        next_id = append_rows(spark, f"{database}.{table}", batch, (lo, hi), next_id)
    return spark.table(f"{database}.{table}")


def songplays_daily_append(spark: SparkSession, root: str) -> DataFrame:
    """Build the songplays fact from the event log one log-file day at a time."""
    return songplays_by_day(
        spark, read_parquet_table(spark, root, "listen_events"), read_parquet_table(spark, root, "song_catalog")
    )


def songplays_backfill(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The table the daily appends build, computed in one distributed pass.

    Each tuple belongs to the earliest log day that produces it; ids follow
    (day, tuple) through a range-partitioned sort, so every id of an earlier day is
    below every id of a later day, as with day-by-day appends. Use it to rebuild a
    long history at once instead of replaying one append per day.
    """
    first_day = songplay_rows_by_day(events, songs).groupBy(*SONGPLAY_TUPLE).agg(F.min("day").alias("day"))
    with_ids = with_surrogate_key(first_day, "songplay_id", order=["day", *SONGPLAY_TUPLE])
    return with_ids.select("songplay_id", *SONGPLAY_TUPLE)
