"""Runnable streaming jobs over the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import lake
from tidewater.sources.tables import read_parquet_table
from tidewater.streaming import zones


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_customer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Trusted customer zone maintained from the customer landing stream."""
    return zones.stream_customer_trusted(spark, _path(root, "customer_landing"))


def stream_accelerometer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Trusted accelerometer zone maintained from the reading stream."""
    customers = read_parquet_table(spark, root, "customer_landing")
    return zones.stream_accelerometer_trusted(spark, _path(root, "accelerometer_landing"), customers)


def stream_step_trainer_trusted(spark: SparkSession, root: str) -> DataFrame:
    """Trusted step-trainer zone maintained from the device stream."""
    curated = lake.customers_curated(
        lake.customer_trusted(read_parquet_table(spark, root, "customer_landing")),
        read_parquet_table(spark, root, "accelerometer_landing"),
    )
    return zones.stream_step_trainer_trusted(spark, _path(root, "step_trainer_landing"), curated)


def stream_session_item_history(spark: SparkSession, root: str) -> DataFrame:
    """Session-item table maintained from the event stream."""
    return zones.stream_session_item_history(spark, _path(root, "listen_events"))


def stream_plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per hour maintained from the event stream."""
    songs = read_parquet_table(spark, root, "song_catalog")
    return zones.stream_plays_by_hour(spark, _path(root, "listen_events"), songs)
