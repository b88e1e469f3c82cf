"""Streaming versions of the trusted zones, the session-item table and plays per hour.

Every stream keeps its checkpoint and output under the shared folder, in a
location derived from the stream's name and its source path, so rerunning the
same stream resumes where it stopped and a rerun with no new files adds nothing.

No stream keeps state that grows with its input. Rows that have to be distinct across all
batches are compared with the stored zone, which is partitioned by day: a batch reads only
the days that it brings. Upserts read and replace only the parts of a table that hold keys
of the batch. A batch that is tried again finds its own rows and changes nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import epoch_ms_to_date
from tidewater.plans import lake, serving, warehouse
from tidewater.plans.serving import ARRIVAL
from tidewater.session import path_exists, shared_dir
from tidewater.sinks.keyed import open_keyed, upsert_keyed

# Bumped whenever a stream's transformation or state changes shape, so a changed
# stream starts from a new checkpoint instead of resuming incompatible state.
STREAM_LOGIC_VERSION = 2


def stream_location(spark: SparkSession, name: str, source: str) -> str:
    """Stable folder of one stream over one source: ``checkpoint`` and ``output`` live below it."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidewater/streams/{name}-v{STREAM_LOGIC_VERSION}-{tag}"


def _watch_path(spark: SparkSession, source: str) -> str:
    """The file source watches folders; a single file is watched through a glob matching only it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{source[:-1]}[{source[-1]}]"
    return source


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file or folder as a stream; new files are picked up once each."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_watch_path(spark, source))


def _schema_of(spark: SparkSession, source: str) -> T.StructType:
    return spark.read.parquet(source).schema


def run_available(writer) -> None:
    """Start a stream writer with ``availableNow``, process everything new, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_zone(
    spark: SparkSession,
    name: str,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run ``transform`` over new files of ``source`` and append its rows to a Parquet zone.

    The file sink commits each batch atomically with the checkpoint, so a restart
    neither loses nor repeats rows. Returns the zone.
    """
    loc = stream_location(spark, name, source)
    stream = read_stream(spark, source, _schema_of(spark, source), max_files_per_trigger)
    writer = (
        transform(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{loc}/checkpoint")
        .option("path", f"{loc}/output")
        .outputMode("append")
    )
    run_available(writer)
    return spark.read.parquet(f"{loc}/output")


def new_rows(batch: DataFrame, zone: str) -> DataFrame:
    """The distinct rows of ``batch``, with their ``day``, that the zone at the path ``zone`` lacks."""
    spark = batch.sparkSession
    if not path_exists(spark, zone):
        return batch.distinct()
    days = [r[0] for r in batch.select("day").distinct().collect()]
    stored = spark.read.schema(batch.schema).parquet(zone).where(F.col("day").isin(days))
    return batch.subtract(stored.select(*batch.columns))


def distinct_zone(
    spark: SparkSession,
    name: str,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    day: Column,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Like ``append_zone``, but a row is stored once however often and in whatever batch it comes.

    ``day`` gives the day of a transformed row, by which the zone is partitioned; rows
    without one share 1970-01-01.
    """
    loc = stream_location(spark, name, source)
    zone = f"{loc}/zone"
    dated = F.coalesce(day, F.lit(date(1970, 1, 1))).alias("day")

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("*", dated).persist()
        new_rows(rows, zone).write.mode("append").partitionBy("day").parquet(zone)
        rows.unpersist()

    stream = read_stream(spark, source, _schema_of(spark, source), max_files_per_trigger)
    run_available(transform(stream).writeStream.foreachBatch(add).option("checkpointLocation", f"{loc}/checkpoint"))
    none = transform(spark.read.parquet(source)).select("*", dated).limit(0)
    return (spark.read.schema(none.schema).parquet(zone) if path_exists(spark, zone) else none).drop("day")


def stream_customer_trusted(spark: SparkSession, customers: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the trusted customer zone current; repeats in the input stay, reprocessing adds none."""
    return append_zone(spark, "customer_trusted", customers, lake.customer_trusted, max_files_per_trigger)


def stream_accelerometer_trusted(
    spark: SparkSession, readings: str, customers: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the trusted accelerometer zone current and distinct across all batches."""
    emails = (
        lake.customer_trusted(customers)
        .select(F.col("email").alias("user"))
        .where(F.col("user").isNotNull())
        .distinct()
    )

    def transform(stream: DataFrame) -> DataFrame:
        return stream.join(emails, "user", "left_semi")

    day = epoch_ms_to_date("timestamp")
    return distinct_zone(spark, "accelerometer_trusted", readings, transform, day, max_files_per_trigger)


def stream_step_trainer_trusted(
    spark: SparkSession, steps: str, curated: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the trusted step-trainer zone current and distinct across all batches."""
    serials = curated.select("serialnumber").where(F.col("serialnumber").isNotNull()).distinct()

    def transform(stream: DataFrame) -> DataFrame:
        owned = stream.join(serials, "serialnumber", "left_semi")
        return owned.select("sensorreadingtime", "serialnumber", "distancefromobject")

    day = epoch_ms_to_date("sensorreadingtime")
    return distinct_zone(spark, "step_trainer_trusted", steps, transform, day, max_files_per_trigger)


def upsert_stream(
    spark: SparkSession,
    name: str,
    source: str,
    prepare: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    order: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain a table with one row per ``key`` from a stream; the greatest ``order`` wins.

    Each batch reads and replaces only the parts of the table that hold its keys. Returns the
    table, order columns included.
    """
    loc = stream_location(spark, name, source)
    table = re.sub(r"\W", "_", loc.rpartition("/")[2])
    schema = prepare(spark.read.parquet(source)).schema

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, "streams", table, order, batch_wins=False)

    open_keyed(spark, "streams", table, schema, key, f"{loc}/table")
    stream = read_stream(spark, source, _schema_of(spark, source), max_files_per_trigger)
    run_available(prepare(stream).writeStream.foreachBatch(upsert).option("checkpointLocation", f"{loc}/checkpoint"))
    return spark.table(f"streams.{table}").select(*schema.fieldNames())


def stream_session_item_history(
    spark: SparkSession, events: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the session-item table from the event stream; the newest (file, line) wins.

    The table keeps the arrival order, so a late row that arrives in a later batch
    loses to a newer row stored earlier.
    """

    def prepare(rows: DataFrame) -> DataFrame:
        return serving.session_items(serving.consolidate_events(rows, keep=ARRIVAL))

    key = ["sessionId", "itemInSession"]
    table = upsert_stream(spark, "session_item_history", events, prepare, key, ARRIVAL, max_files_per_trigger)
    return table.select(*key, "artist", "song_title", "song_length")


def stream_plays_by_hour(
    spark: SparkSession, events: str, songs: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep plays per hour current; each distinct songplay tuple counts once across batches."""
    catalog = (
        songs.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .select("title", "artist_name", "song_id", "artist_id")
        .distinct()
    )

    def transform(rows: DataFrame) -> DataFrame:
        plays = warehouse.song_plays(rows).where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
        joined = plays.join(catalog, (plays["song"] == catalog["title"]) & (plays["artist"] == catalog["artist_name"]))
        return warehouse.songplay_tuple(joined)

    tuples = distinct_zone(spark, "plays_by_hour", events, transform, F.to_date("start_time"), max_files_per_trigger)
    per_hour = tuples.groupBy(F.hour("start_time").cast("int").alias("hour"))
    return per_hour.agg(F.count(F.lit(1)).alias("play_count")).orderBy("hour")
