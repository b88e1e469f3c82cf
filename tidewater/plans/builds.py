"""End-to-end builds: the serving tables and the warehouse star from raw landing files.

Each build composes the operators of its domain, publishes every table it makes
to the catalog and returns one row per table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.values import coerce
from tidewater.operators import quality
from tidewater.plans import serving, warehouse
from tidewater.plans.ingest_jobs import (
    ERROR_BUDGET,
    EVENT_CSVS,
    EVENT_LOGS,
    SONG_FILES,
    consolidated_rows,
)
from tidewater.schemas import CONSOLIDATED_COLUMNS, EVENT_CSV_COLUMNS, STAGING_EVENTS_SCHEMA, STAGING_SONGS_SCHEMA
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import guard_not_null, reset_tables, write_with_layout
from tidewater.sinks.csv import write_quoted_csv
from tidewater.sources.csv_lines import parse_csv_lines, read_csv_dir
from tidewater.sources.json_records import load_json_records
from tidewater.sources.lines import under
from tidewater.sources.tables import read_parquet_table

SERVING_DB = "serving"
WAREHOUSE_DB = "warehouse"
WAREHOUSE_TABLES = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time")


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.table_row_counts(tables)


def typed_lookup_rows(rows: DataFrame) -> DataFrame:
    """Consolidated text rows with their numbers converted; unparsable numbers become null.

    A key left null by a failed conversion is rejected by the keyed tables.
    """
    return rows.select(
        "artist",
        "firstName",
        "gender",
        coerce("itemInSession", "int").alias("itemInSession"),
        "lastName",
        coerce("length", "double").alias("length"),
        "level",
        "location",
        coerce("sessionId", "bigint").alias("sessionId"),
        "song",
        coerce("userId", "bigint").alias("userId"),
        F.col("path").alias("log_file"),
        "line_no",
    )


def serving_tables(spark: SparkSession, lines: DataFrame, database: str = SERVING_DB) -> DataFrame:
    """Event CSV lines to a consolidated CSV and three keyed lookup tables; row count per table.

    The CSV keeps the text exactly as read. The keyed tables are built with
    last-write-wins upserts ordered by (file, line), so loading the same files
    again leaves every table unchanged.
    """
    csv_lines = under(lines, EVENT_CSVS).where(F.col("path").endswith(".csv"))
    rows = parse_csv_lines(csv_lines, EVENT_CSV_COLUMNS, header=True, keep=("path", "line_no"))
    consolidated = consolidated_rows(rows, keep=("path", "line_no"))
    csv_path = fresh_dir(spark, "consolidated_events")
    write_quoted_csv(consolidated.select(*CONSOLIDATED_COLUMNS), csv_path)
    written_csv = read_csv_dir(spark, csv_path, CONSOLIDATED_COLUMNS)

    typed = typed_lookup_rows(consolidated)
    reset_tables(spark, database, ["session_item_history", "user_session_history", "song_listeners"])
    session_item = write_with_layout(
        serving.session_item_history(typed), database, "session_item_history",
        fresh_dir(spark, "session_item_history"), style="key", key="sessionId",
        sort_by=["sessionId", "itemInSession"],
    )
    user_session = write_with_layout(
        serving.user_session_history(typed), database, "user_session_history",
        fresh_dir(spark, "user_session_history"), style="key", key=["userId", "sessionId"],
        sort_by=["userId", "sessionId", "itemInSession"],
    )
    listeners = write_with_layout(
        serving.song_listeners(typed), database, "song_listeners",
        fresh_dir(spark, "song_listeners"), style="key", key="song_title",
        sort_by=["song_title", "userId"],
    )
    return _counts(
        {
            "consolidated_events": written_csv,
            "session_item_history": session_item,
            "user_session_history": user_session,
            "song_listeners": listeners,
        }
    )


def serving_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the serving build over the ``landing_files`` table of ``root``."""
    return serving_tables(spark, read_parquet_table(spark, root, "landing_files"))


def warehouse_star(
    spark: SparkSession, lines: DataFrame, database: str = WAREHOUSE_DB, max_errors: int = ERROR_BUDGET
) -> DataFrame:
    """Reset the namespace, stage event and song JSON, build and store the star; count each table.

    Both loads are checked against the error budget before any table is dropped or
    written, so a failed load leaves the namespace as it was and fails the job.
    ``null_keys`` counts rows whose first column is null.
    """
    events, _ = load_json_records(under(lines, EVENT_LOGS), STAGING_EVENTS_SCHEMA, max_errors, "staging_events")
    songs, _ = load_json_records(under(lines, SONG_FILES), STAGING_SONGS_SCHEMA, max_errors, "staging_songs")

    reset_tables(spark, database, WAREHOUSE_TABLES)
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame, **layout) -> DataFrame:
        stored[name] = write_with_layout(df, database, name, fresh_dir(spark, name), **layout)
        return stored[name]

    staged_events = store("staging_events", events, style="even")
    staged_songs = store("staging_songs", songs, style="even")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = guard_not_null(
        warehouse.fact_songplays(staged_events, staged_songs, spread=buckets), ["start_time", "user_id"], "songplays"
    )
    store("songplays", fact, style="key", key="start_time", sort_by=["start_time"], buckets=buckets, prepartitioned=True)
    store("users", warehouse.dim_users(staged_events), style="all", sort_by=["user_id"])
    store("songs", warehouse.dim_songs(staged_songs), style="all", sort_by=["song_id"])
    store("artists", warehouse.dim_artists(staged_songs), style="all", sort_by=["artist_id"])
    store("time", warehouse.dim_time(staged_events), style="key", key="start_time", sort_by=["start_time"])

    parts = []
    for name in WAREHOUSE_TABLES:
        df = stored[name]
        first = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(first).isNull()).alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse build over the ``landing_files`` table of ``root``."""
    return warehouse_star(spark, read_parquet_table(spark, root, "landing_files"))


def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse namespace, then list every column of its seven tables."""
    warehouse_star_build(spark, root).collect()
    cols = quality.describe_columns(spark, WAREHOUSE_DB)
    return cols.where(F.col("table_name").isin(*WAREHOUSE_TABLES)).orderBy("table_name", "position")
