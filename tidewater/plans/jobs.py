"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input (``listen_events``,
``song_catalog``, ``customer_landing``, ``accelerometer_landing``,
``step_trainer_landing``, ``landing_files``). Every job returns a DataFrame; jobs
that publish tables write them to the catalog first and return what they wrote
or a report of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.operators.quality import Rule
from tidewater.plans import analytics, engagement, lake, listening, model, motion, recommend, usage, warehouse
from tidewater.plans.lake_build import check_and_write_zone
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import guard_not_null, write_with_layout
from tidewater.sources.tables import read_parquet_table

WAREHOUSE_DB = "warehouse"
LAKE_DB = "lake"

INPUT_TABLES = (
    "listen_events",
    "song_catalog",
    "customer_landing",
    "accelerometer_landing",
    "step_trainer_landing",
    "landing_files",
)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_parquet_table(spark, root, name)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "listen_events")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "song_catalog")


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "customer_landing")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "accelerometer_landing")


def _steps(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "step_trainer_landing")


# ---------------------------------------------------------------- warehouse star


def fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Build the songplays fact, store it bucketed and sorted by start time, return it.

    A null start time or user id fails the write. The shuffle that de-duplicates
    the plays already groups them by start time, so the bucketed write adds none.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = warehouse.fact_songplays(_events(spark, root), _songs(spark, root), spread=buckets)
    guarded = guard_not_null(fact, ["start_time", "user_id"], "songplays")
    return write_with_layout(
        guarded,
        WAREHOUSE_DB,
        "songplays",
        fresh_dir(spark, "songplays"),
        style="key",
        key="start_time",
        sort_by=["start_time"],
        buckets=buckets,
        prepartitioned=True,
    )


def songplays_all_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every play-to-catalog match without null guards or de-duplication."""
    return warehouse.songplay_matches(_events(spark, root), _songs(spark, root), guards=False)


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Build the users dimension and store it as a small sorted table for broadcast joins."""
    users = warehouse.dim_users(_events(spark, root))
    return write_with_layout(
        users, WAREHOUSE_DB, "users", fresh_dir(spark, "users"), style="all", sort_by=["user_id"]
    )


def dim_users_plays_only(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension from song plays only."""
    return warehouse.dim_users(_events(spark, root), plays_only=True)


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: distinct song records of the catalog."""
    return warehouse.dim_songs(_songs(spark, root))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: distinct artist records of the catalog."""
    return warehouse.dim_artists(_songs(spark, root))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Build the time dimension and store it bucketed and sorted by start time.

    De-duplicating the seconds already hash-partitions them by start time, so the
    bucketed write adds no shuffle.
    """
    time = warehouse.dim_time(_events(spark, root))
    return write_with_layout(
        time, WAREHOUSE_DB, "time", fresh_dir(spark, "time"), style="key", key="start_time",
        sort_by=["start_time"], prepartitioned=True,
    )


def dim_time_weekday_names(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension with the weekday named instead of numbered."""
    return warehouse.dim_time(_events(spark, root), weekday="name")


def latest_user_level(spark: SparkSession, root: str) -> DataFrame:
    """Each user's name, gender and level at the user's latest logged event."""
    return warehouse.latest_user_level(_events(spark, root))


def unmatched_play_songs(spark: SparkSession, root: str) -> DataFrame:
    """Plays per (song, artist) that match no catalog entry."""
    return warehouse.unmatched_plays(_events(spark, root), _songs(spark, root))


# ---------------------------------------------------------------- analytics


def _star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    events, songs = _events(spark, root), _songs(spark, root)
    return events, songs, warehouse.songplay_rows(events, songs)


def top_songs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most played titles."""
    _, songs, plays = _star(spark, root)
    return analytics.top_songs(plays, warehouse.dim_songs(songs), k)


def top_songs_by_artist(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most played (title, artist name) pairs."""
    _, songs, plays = _star(spark, root)
    return analytics.top_songs_by_artist(
        plays, warehouse.dim_songs(songs), warehouse.dim_artists(songs), k
    )


def peak_hours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest hours of the day."""
    events, _, plays = _star(spark, root)
    return analytics.peak_hours(plays, warehouse.dim_time(events), k)


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per hour of day in clock order."""
    events, _, plays = _star(spark, root)
    return analytics.plays_by_hour(plays, warehouse.dim_time(events))


def plays_by_user_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per users-dimension level."""
    events, _, plays = _star(spark, root)
    return analytics.plays_by_user_level(plays, warehouse.dim_users(events))


def plays_by_user_level_between(
    spark: SparkSession,
    root: str,
    start: str = "2021-03-08 00:00:00",
    end: str = "2021-03-14 23:59:59",
) -> DataFrame:
    """Plays per users-dimension level within an inclusive time range."""
    events = _events(spark, root)
    plays = warehouse.songplay_rows(warehouse.events_between(events, start, end), _songs(spark, root))
    return analytics.plays_by_user_level_between(plays, warehouse.dim_users(events), start, end)


def level_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, plays and plays per listener per level at play time."""
    _, _, plays = _star(spark, root)
    return analytics.level_engagement(plays)


def most_active_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most active listeners with names and level."""
    events, _, plays = _star(spark, root)
    return analytics.most_active_users(plays, warehouse.dim_users(events), k)


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per weekday."""
    events, _, plays = _star(spark, root)
    return analytics.plays_by_weekday(plays, warehouse.dim_time(events))


# ---------------------------------------------------------------- lake


def customer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Trusted customer zone, checked and written as a JSON catalog table."""
    zone = lake.customer_trusted(_customers(spark, root))
    return _publish_zone(spark, zone, "customer_trusted")


def accelerometer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Trusted accelerometer zone, checked and written as a JSON catalog table."""
    trusted = lake.customer_trusted(_customers(spark, root))
    zone = lake.accelerometer_trusted(_readings(spark, root), trusted)
    return _publish_zone(spark, zone, "accelerometer_trusted")


def customers_curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated customer zone, checked and written as a JSON catalog table."""
    trusted = lake.customer_trusted(_customers(spark, root))
    zone = lake.customers_curated(trusted, _readings(spark, root))
    return _publish_zone(spark, zone, "customers_curated")


def _curated(spark: SparkSession, root: str) -> DataFrame:
    trusted = lake.customer_trusted(_customers(spark, root))
    return lake.customers_curated(trusted, _readings(spark, root))


def step_trainer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Trusted step-trainer zone, checked and written as a JSON catalog table."""
    zone = lake.step_trainer_trusted(_steps(spark, root), _curated(spark, root))
    return _publish_zone(spark, zone, "step_trainer_trusted")


def _training(spark: SparkSession, root: str, same_owner: bool) -> DataFrame:
    customers, readings, steps = _customers(spark, root), _readings(spark, root), _steps(spark, root)
    trusted = lake.customer_trusted(customers)
    curated = lake.customers_curated(trusted, readings)
    return lake.machine_learning_curated(
        lake.step_trainer_trusted(steps, curated),
        lake.accelerometer_trusted(readings, trusted),
        curated,
        same_owner=same_owner,
    )


def machine_learning_curated(spark: SparkSession, root: str) -> DataFrame:
    """Training table (time-only pairing), checked and written as a JSON catalog table."""
    return _publish_zone(spark, _training(spark, root, False), "machine_learning_curated")


def machine_learning_curated_same_owner(spark: SparkSession, root: str) -> DataFrame:
    """Training table pairing a step reading only with its own device owner's readings."""
    return _training(spark, root, True)


def connected_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows connecting consenting customers, their readings and their device's readings."""
    return lake.connected_row_count(_customers(spark, root), _readings(spark, root), _steps(spark, root))


def latest_customer_per_email(spark: SparkSession, root: str) -> DataFrame:
    """One customer row per email: the latest registration."""
    return lake.latest_customer_per_email(_customers(spark, root))


def reduced_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Latest registrations joined to their readings and own device's readings."""
    return lake.reduced_dataset(_customers(spark, root), _readings(spark, root), _steps(spark, root))


def _publish_zone(spark: SparkSession, zone: DataFrame, table: str) -> DataFrame:
    stored, _ = check_and_write_zone(spark, zone, LAKE_DB, table)
    return stored


# ---------------------------------------------------------------- checks


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row count per input table."""
    return quality.table_row_counts({n: _t(spark, root, n) for n in INPUT_TABLES})


def reconcile_counts(
    spark: SparkSession, root: str, expected: list[tuple[str, int]] | None = None
) -> DataFrame:
    """Actual against expected row counts with a verdict per table.

    Without explicit expectations each input table is expected to hold no repeated
    rows, so the expected count is its number of distinct rows and a mismatch
    measures how many repeats arrived.
    """
    actual = quality.table_row_counts({n: _t(spark, root, n) for n in INPUT_TABLES})
    if expected is None:
        wanted = quality.union_all(
            [
                _t(spark, root, n)
                .distinct()
                .agg(F.count(F.lit(1)).alias("expected"))
                .select(F.lit(n).alias("table_name"), "expected")
                for n in INPUT_TABLES
            ]
        )
    else:
        wanted = quality.expectations(spark, expected)
    return quality.reconcile_counts(actual, wanted)


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a null key per input table."""
    keys = {
        "listen_events": "userId",
        "song_catalog": "song_id",
        "customer_landing": "email",
        "accelerometer_landing": "user",
        "step_trainer_landing": "serialnumber",
    }
    return quality.null_key_counts({n: (_t(spark, root, n), k) for n, k in keys.items()})


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the catalog's song id key."""
    return quality.key_profile(_songs(spark, root), "song_id")


def duplicate_song_ids(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The song ids repeated most often in the catalog."""
    return quality.duplicate_keys(_songs(spark, root), ["song_id"], k, skip_null_keys=True)


def duplicate_artist_records(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The (artist id, name) pairs with the most rows in the artists dimension."""
    return quality.duplicate_keys(warehouse.dim_artists(_songs(spark, root)), ["artist_id", "name"], k)


def duplicate_step_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every (reading time, serial) that occurs more than once."""
    return quality.duplicate_keys(_steps(spark, root), ["sensorreadingtime", "serialnumber"], None)


def join_match_profile(spark: SparkSession, root: str) -> DataFrame:
    """Matches, distinct songs and distinct artists of the unguarded play-to-catalog join."""
    m = warehouse.songplay_matches(_events(spark, root), _songs(spark, root), guards=False)
    return m.agg(
        F.count(F.lit(1)).alias("matches"),
        F.countDistinct("song_id").alias("distinct_songs"),
        F.countDistinct("artist_id").alias("distinct_artists"),
    )


def timestamp_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play seconds against total plays."""
    plays = warehouse.song_plays(_events(spark, root))
    second = (F.col("ts") - F.pmod(F.col("ts"), F.lit(1000))) / F.lit(1000)
    return plays.agg(
        F.countDistinct(second.cast("long")).alias("distinct_seconds"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def distinct_emails(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct customer emails beside the row count."""
    return quality.distinct_count(_customers(spark, root), "email", "distinct_emails")


ZONE_QUALITY_RULES = (
    Rule("ColumnCount > 0", "column_count"),
    Rule("RowCount > 0", "row_count"),
    Rule("IsComplete email", "complete", column="email"),
    Rule("NoDuplicateRows", "no_duplicates"),
)


def zone_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate a small rule set on the trusted customer zone and publish it with the zone.

    The outcomes are recorded in the lake's rule log before the zone is written;
    a failed rule never blocks the write.
    """
    zone = lake.customer_trusted(_customers(spark, root))
    _, outcomes = check_and_write_zone(spark, zone, LAKE_DB, "customer_trusted", ZONE_QUALITY_RULES)
    return outcomes.select("rule", "metric", "passed")


# ---------------------------------------------------------------- usage and model


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listeners per day."""
    return usage.approx_daily_listeners(_events(spark, root))


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting devices per day."""
    return usage.approx_daily_devices(_steps(spark, root))


def step_distance_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of step distance from accelerometer motion."""
    path = fresh_dir(spark, "distance_training")
    _training(spark, root, True).write.parquet(path)  # fitting reads it many times
    return model.predict_distance(spark.read.parquet(path))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listening session: user, first and last play, plays and distinct songs."""
    return usage.session_summary(_events(spark, root))


def daily_active_levels(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct listeners per day and subscription level."""
    return usage.daily_active_levels(_events(spark, root))


# ---------------------------------------------------------------- listeners, songs and motion


def subscription_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's unbroken stretches at one subscription level."""
    return listening.subscription_periods(_events(spark, root))


def subscription_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades, downgrades and cancellations by registration month."""
    return listening.subscription_cohorts(_events(spark, root))


def listener_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per listener, stored as a table bucketed by user."""
    profiles = listening.listener_profiles(_events(spark, root))
    return write_with_layout(
        profiles, WAREHOUSE_DB, "listener_profiles", fresh_dir(spark, "listener_profiles"), style="key", key="user_id"
    )


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The most songs playing at once in each hour."""
    return listening.peak_concurrent_plays(_events(spark, root))


def weekly_song_chart(spark: SparkSession, root: str) -> DataFrame:
    """Every song's plays and rank per week beside its rank the week before."""
    _, songs, plays = _star(spark, root)
    return listening.weekly_song_chart(plays, songs)


def catalog_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Catalog songs that unmatched plays probably mean."""
    return listening.catalog_match_candidates(_events(spark, root), _songs(spark, root))


def song_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Plays of each song and the thumbs and playlist additions they earned."""
    return engagement.song_feedback(_events(spark, root))


def song_companions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` songs most often played in the same sessions as each song."""
    return engagement.song_companions(_star(spark, root)[2], k)


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many listeners of each starting week still play songs in later weeks."""
    return engagement.listener_retention(_events(spark, root))


def song_recommendations(spark: SparkSession, root: str, until: str = "2021-03-25 00:00:00") -> DataFrame:
    """Ten songs for each listener that are new to them, learned from plays before ``until``."""
    return recommend.recommend_songs(_star(spark, root)[2], until)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The longest pause between readings of each accelerometer user."""
    return motion.reading_gaps(_readings(spark, root))


def readings_before_consent(spark: SparkSession, root: str) -> DataFrame:
    """Trusted readings taken before their owner's consent date, per user."""
    return motion.readings_before_consent(_customers(spark, root), _readings(spark, root))


def motion_features(spark: SparkSession, root: str, window_ms: int = 1000) -> DataFrame:
    """The wearer's motion in the time up to each trusted step reading."""
    customers, readings = _customers(spark, root), _readings(spark, root)
    trusted = lake.customer_trusted(customers)
    curated = lake.customers_curated(trusted, readings)
    steps = lake.step_trainer_trusted(_steps(spark, root), curated)
    return motion.motion_features(steps, lake.accelerometer_trusted(readings, trusted), curated, window_ms)
