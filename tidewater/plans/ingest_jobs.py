"""Runnable landing-area jobs: CSV and JSON loads, load reports and inventories.

All of them read the ``landing_files`` table of an input folder: one row per line
of a landing file, with its path and line number.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import union_all
from tidewater.schemas import (
    ACCELEROMETER_SCHEMA,
    CONSOLIDATED_COLUMNS,
    CUSTOMER_SCHEMA,
    EVENT_CSV_COLUMNS,
    STAGING_EVENTS_SCHEMA,
    STAGING_SONGS_SCHEMA,
    STEP_TRAINER_SCHEMA,
)
from tidewater.session import fresh_dir, shared_dir
from tidewater.sinks.catalog import write_with_layout
from tidewater.sinks.csv import write_quoted_csv
from tidewater.sinks.zones import write_zone
from tidewater.sources import inventory
from tidewater.sources.csv_lines import parse_csv_lines, read_csv_dir
from tidewater.sources.json_records import (
    covered_lines,
    load_error_report as _error_report,
    load_json_records,
    load_prefixes,
    manifest_entries,
    parse_json_records,
    read_json_paths,
    register_json_table,
    select_manifest_files,
    stage_parsed,
    write_json_paths,
)
from tidewater.sources.lines import under
from tidewater.sources.tables import read_parquet_table

ERROR_BUDGET = 10_000
EVENT_LOGS = "log_data/"
SONG_FILES = "song_data/"
EVENT_CSVS = "event_data/"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, "landing_files")


def event_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the daily event CSVs as the 17 text columns, header lines skipped."""
    return parse_csv_lines(under(lines, EVENT_CSVS), EVENT_CSV_COLUMNS, header=True, keep=keep)


def consolidated_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """CSV rows that name an artist, reduced to the eleven lookup columns as text."""
    named = rows.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))
    return named.select(*CONSOLIDATED_COLUMNS, *keep)


def event_csv_read(spark: SparkSession, root: str) -> DataFrame:
    """Every daily event CSV row as 17 text columns."""
    return event_rows(_lines(spark, root))


def consolidated_events_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the consolidated rows as one fully quoted CSV dataset and return what reads back."""
    rows = consolidated_rows(event_rows(_lines(spark, root)))
    path = fresh_dir(spark, "consolidated_events_csv")
    write_quoted_csv(rows, path)
    return read_csv_dir(spark, path, CONSOLIDATED_COLUMNS)


def staging_events_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging rows of the JSON event logs, within an error budget of 10,000 rejects.

    The rejects stay available as the view ``staging_events_rejects`` for the error report.
    """
    accepted, rejects = load_json_records(
        under(_lines(spark, root), EVENT_LOGS), STAGING_EVENTS_SCHEMA, ERROR_BUDGET, "staging_events"
    )
    _error_report(rejects).createOrReplaceTempView("staging_events_rejects")
    return accepted


def event_json_paths_load(spark: SparkSession, root: str, paths_file: str | None = None) -> DataFrame:
    """Staging rows of the JSON event logs, with the columns filled as a JSON-paths file says.

    The nth path of the file fills the nth column, whatever its name; a file with more or
    fewer paths than columns fails the load. Without ``paths_file`` one that names each column in
    its place is written and used. The rejects are available as the view
    ``event_json_paths_rejects``.
    """
    if paths_file is None:
        paths_file = fresh_dir(spark, "event_json_paths")
        write_json_paths(spark, STAGING_EVENTS_SCHEMA, paths_file)
    lines = under(_lines(spark, root), EVENT_LOGS)
    paths = read_json_paths(spark, paths_file)
    accepted, rejects = load_json_records(lines, STAGING_EVENTS_SCHEMA, ERROR_BUDGET, "event_json_paths", paths)
    _error_report(rejects).createOrReplaceTempView("event_json_paths_rejects")
    return accepted


def staging_songs_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging rows of the song files, within an error budget of 10,000 rejects."""
    accepted, _ = load_json_records(
        under(_lines(spark, root), SONG_FILES), STAGING_SONGS_SCHEMA, ERROR_BUDGET, "staging_songs"
    )
    return accepted


def load_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected event-log line with file, position, column and reason, latest first."""
    parsed = parse_json_records(under(_lines(spark, root), EVENT_LOGS), STAGING_EVENTS_SCHEMA)
    return _error_report(parsed.where(F.col("_reason").isNotNull()))


def manifest_load(
    spark: SparkSession, root: str, manifest: str = "manifests/log_manifest-00.json"
) -> DataFrame:
    """Staging rows of only the event-log files a manifest lists."""
    lines = _lines(spark, root)
    chosen = select_manifest_files(lines, manifest)
    accepted, _ = load_json_records(
        under(chosen, EVENT_LOGS), STAGING_EVENTS_SCHEMA, ERROR_BUDGET, "manifest_load"
    )
    return accepted


def prefix_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the event logs prefix by prefix; files, accepted and rejected records and status of each.

    The loaded rows are available as the view ``prefix_load_rows``.
    """
    loaded, report = load_prefixes(
        under(_lines(spark, root), EVENT_LOGS), STAGING_EVENTS_SCHEMA, ERROR_BUDGET, "prefix_load"
    )
    loaded.createOrReplaceTempView("prefix_load_rows")
    return report


#: The first two folders of a path, or the only one.
TWO_FOLDERS = r"^([^/]*/(?:[^/]*/)?)"


def song_prefix_load(spark: SparkSession, root: str, prefixes: Sequence[str] | None = None) -> DataFrame:
    """Staging rows of the song files with their folder; a folder over its error budget is left out.

    ``prefixes`` names the folders to load, such as ``song_data/A/`` (default: all). The
    outcome of each is available as the view ``song_prefix_report``.
    """
    lines = under(_lines(spark, root), SONG_FILES)
    if prefixes is not None:
        lines = lines.where(F.regexp_extract("path", TWO_FOLDERS, 1).isin(list(prefixes)))
    loaded, report = load_prefixes(lines, STAGING_SONGS_SCHEMA, ERROR_BUDGET, "song_prefix_load", TWO_FOLDERS)
    report.createOrReplaceTempView("song_prefix_report")
    return loaded


def write_song_manifest(lines: DataFrame, path: str) -> None:
    """Write a JSON manifest with a mandatory entry for each folder directly below the song files."""
    folder = F.regexp_extract("path", f"^({SONG_FILES}[^/]+)/", 1).alias("folder")
    folders = lines.select(folder).where("folder <> ''").distinct()
    entry = F.struct(F.concat(F.lit("landing://"), "folder").alias("url"), F.lit(True).alias("mandatory"))
    folders.agg(F.sort_array(F.collect_list(entry)).alias("entries")).write.json(path)


def song_manifest_load(spark: SparkSession, root: str, manifest: str | None = None) -> DataFrame:
    """Staging rows of the songs below the folders that a manifest file lists.

    Without a ``manifest`` one that lists all song folders is written and used.
    """
    lines = _lines(spark, root)
    if manifest is None:
        manifest = fresh_dir(spark, "song_manifest")
        write_song_manifest(lines, manifest)
    document = spark.read.text(manifest, wholetext=True).select(F.lit(manifest).alias("path"), F.col("value").alias("body"))
    chosen = covered_lines(lines, manifest_entries(document, manifest), bare_folders=True)
    accepted, _ = load_json_records(chosen, STAGING_SONGS_SCHEMA, ERROR_BUDGET, "song_manifest_load")
    return accepted


def _next_load_id(spark: SparkSession, table: str) -> int:
    """The current time in milliseconds, or more if the latest load has that id already."""
    last = spark.table(table).agg(F.max("load_id")).first()[0] if spark.catalog.tableExists(table) else None
    return max(time.time_ns() // 1_000_000, (last or 0) + 1)


def load_error_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the event logs and the song files, and add their rejected lines to ``staging.load_errors``.

    Each load has an id greater than all before it. Returns the rejects of these two loads,
    latest load first. They are kept whether or not a load exceeds its error budget, which
    only decides if its rows are published.
    """
    loads = (("staging_events", EVENT_LOGS, STAGING_EVENTS_SCHEMA), ("staging_songs", SONG_FILES, STAGING_SONGS_SCHEMA))
    ids = []
    for name, folder, schema in loads:
        parsed = stage_parsed(parse_json_records(under(_lines(spark, root), folder), schema), name)
        ids.append(_next_load_id(spark, "staging.load_errors"))
        rejects = _error_report(parsed.where("_reason is not null"))
        rejects = rejects.select(F.lit(ids[-1]).cast("long").alias("load_id"), F.lit(name).alias("table_name"), "*")
        history = write_zone(rejects, "staging", "load_errors", f"{shared_dir(spark)}/tidewater/load_errors", mode="append")
    return history.where(F.col("load_id").isin(ids)).orderBy(F.desc("load_id"), "path", "line_no")


def landing_tables_publish(spark: SparkSession, root: str) -> DataFrame:
    """Store the three sensor landing folders as catalog tables and report what another session finds in them."""
    tables = (
        ("customer_landing", "customer/landing/", CUSTOMER_SCHEMA),
        ("accelerometer_landing", "accelerometer/landing/", ACCELEROMETER_SCHEMA),
        ("step_trainer_landing", "step_trainer/landing/", STEP_TRAINER_SCHEMA),
    )
    reports = []
    for name, folder, schema in tables:
        lines = under(_lines(spark, root), folder)
        register_json_table(spark, name, lines, schema)
        seen = spark.newSession().table(f"landing.{name}")
        reports.append(
            lines.agg(F.countDistinct("path").alias("file_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(len(seen.columns)).alias("column_count"),
                "file_count",
                F.lit(seen.count()).cast("long").alias("row_count"),
            )
        )
    return union_all(reports)


#: Landing folders with JSON lines.
JSON_FOLDERS = ("log_data", "song_data", "customer/landing", "accelerometer/landing", "step_trainer/landing")


def landing_tables_inferred(spark: SparkSession, root: str, folders: Sequence[str] = JSON_FOLDERS) -> DataFrame:
    """Store each JSON landing folder as a table ``inferred.<folder>`` whose columns its records decide.

    Returns a row per folder and column with its type, the rows that hold a value and all rows.
    A folder without any key has no table.
    """
    lines = _lines(spark, root)
    folder = F.coalesce(*[F.when(F.startswith("path", F.lit(f"{f}/")), f) for f in folders])
    placed = lines.select(folder.alias("folder"), "body").where("folder is not null")
    columns: dict[str, list[tuple[str, str, list[str]]]] = {}
    for r in inventory.inferred_columns(placed).orderBy("folder", "column_name").collect():  # a row per column
        columns.setdefault(r["folder"], []).append((r["column_name"], r["data_type"], r["keys"]))
    reports = []
    for name, found in columns.items():
        table = re.sub(r"\W", "_", name)
        rows = inventory.inferred_rows(placed.where(F.col("folder") == name), found)
        stored = write_with_layout(rows, "inferred", table, fresh_dir(spark, f"inferred_{table}"), style="even")
        filled = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.count(f"`{c}`").alias("filled")) for c, kind, _ in found])
        counted = stored.agg(filled.alias("columns"), F.count(F.lit(1)).alias("row_count"))
        reports.append(counted.select(F.lit(name).alias("folder"), F.inline("columns"), "row_count"))
    if not reports:
        return spark.createDataFrame([], "folder string, column_name string, data_type string, filled bigint, row_count bigint")
    return union_all(reports)


def landing_customers_read(spark: SparkSession, root: str) -> DataFrame:
    """Customer landing JSON as a typed table (keys in any case), stored in the catalog."""
    lines = under(_lines(spark, root), "customer/landing/")
    return register_json_table(spark, "customer", lines, CUSTOMER_SCHEMA)


def landing_accelerometer_read(spark: SparkSession, root: str) -> DataFrame:
    """Accelerometer landing JSON as a typed table (keys in any case), stored in the catalog."""
    lines = under(_lines(spark, root), "accelerometer/landing/")
    return register_json_table(spark, "accelerometer", lines, ACCELEROMETER_SCHEMA)


def landing_step_trainer_read(spark: SparkSession, root: str) -> DataFrame:
    """Step-trainer landing JSON as a typed table (keys in any case), stored in the catalog."""
    lines = under(_lines(spark, root), "step_trainer/landing/")
    return register_json_table(spark, "step_trainer", lines, STEP_TRAINER_SCHEMA)


def landing_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """JSON keys, their frequency and value kinds per lake landing folder."""
    lines = _lines(spark, root)
    lake_lines = lines.where(
        F.col("path").startswith("customer/")
        | F.col("path").startswith("accelerometer/")
        | F.col("path").startswith("step_trainer/")
    )
    return inventory.key_inventory(lake_lines)


def source_inventory(spark: SparkSession, root: str, depth: int = 2) -> DataFrame:
    """Files, records, bytes and a sample record per landing directory prefix."""
    return inventory.source_inventory(_lines(spark, root), depth)
