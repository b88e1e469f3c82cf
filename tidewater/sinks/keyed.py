"""Lookup tables partitioned by a hash of their key.

The slot of a key is a partition column, so whoever knows the keys knows the partitions: an
upsert reads and replaces only the slots that its batch touches, and a lookup of many keys
reads only the slots that hold them. The files of all other slots stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.keys import upsert_by_key
from tidewater.session import fresh_dir
from tidewater.sinks.catalog import ensure_namespace
from tidewater.sinks.zones import write_zone

SLOT = "slot"
SLOTS = 64


def slot_of(key: Sequence[str], slots: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def _layout(spark: SparkSession, name: str) -> tuple[list[str], int]:
    """The key columns and the number of slots that a keyed table was written with."""
    properties = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return properties["keyed.by"].split(","), int(properties["keyed.slots"])


def _slotted(rows: DataFrame, table: DataFrame, key: Sequence[str], slots: int) -> tuple[DataFrame, list[int]]:
    """``rows`` stored with their slots, and which slots those are (at most ``slots`` numbers).

    Keys are cast to the types of the table first, since equal numbers of different types have different hashes.
    """
    spark = rows.sparkSession
    cast = rows.withColumns({c: F.col(c).cast(table.schema[c].dataType) for c in key})
    path = fresh_dir(spark, "slotted-rows")
    cast.dropna(subset=list(key)).withColumn(SLOT, slot_of(key, slots)).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, [r[0] for r in stored.select(SLOT).distinct().collect()]


def open_keyed(
    spark: SparkSession, database: str, table: str, schema: StructType, key: Sequence[str], path: str, slots: int = SLOTS
) -> None:
    """Create a keyed table at ``path`` unless the catalog has it; rows that an earlier session stored there count."""
    name = f"{database}.{table}"
    ensure_namespace(spark, database)
    if not spark.catalog.tableExists(name):
        none = spark.createDataFrame([], schema).withColumn(SLOT, slot_of(key, slots))
        write_zone(none, database, table, path, "replace", [SLOT], source="parquet")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('keyed.by'='{','.join(key)}', 'keyed.slots'='{slots}')")


def write_keyed(df: DataFrame, database: str, table: str, key: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Store ``df`` as a new table with slots by ``key``, replacing one of that name.

    A table that will be upserted into has one row per key. Rows with a null key are left
    out. Returns the stored rows without their slot.
    """
    spark, name = df.sparkSession, f"{database}.{table}"
    ensure_namespace(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    open_keyed(spark, database, table, df.schema, key, fresh_dir(spark, table), slots)
    rows = df.dropna(subset=list(key)).withColumn(SLOT, slot_of(key, slots))
    return write_zone(rows, database, table, "", "replace", [SLOT]).drop(SLOT)


def upsert_keyed(batch: DataFrame, database: str, table: str, order: Sequence[str], batch_wins: bool = True) -> DataFrame:
    """Merge ``batch`` into a keyed table; see ``upsert_by_key`` for who wins.

    Only the slots of the batch's keys are read and written. A replay of the same batch
    gives the same rows. Returns the stored rows without their slot.
    """
    spark, name = batch.sparkSession, f"{database}.{table}"
    key, slots = _layout(spark, name)
    current = spark.table(name)
    rows, touched = _slotted(batch, current, key, slots)
    if touched:
        kept = [c for c in current.columns if c != SLOT]
        merged = upsert_by_key(current.where(F.col(SLOT).isin(touched)).select(*kept), rows.drop(SLOT), key, order, batch_wins)
        write_zone(merged.select(*kept).withColumn(SLOT, slot_of(key, slots)), database, table, "", "replace", [SLOT])
    return spark.table(name).drop(SLOT)


def lookup_keyed(spark: SparkSession, database: str, table: str, keys: DataFrame) -> DataFrame:
    """The rows of a keyed table whose keys are in ``keys``, which may be of any size.

    ``keys`` holds the first key columns or all of them; with all of them only their slots
    are read. Repeated keys count once, null ones find nothing.
    """
    name = f"{database}.{table}"
    key, slots = _layout(spark, name)
    stored = spark.table(name)
    given = [c for c in key if c in keys.columns]
    if given != key:
        return stored.join(keys.select(*given).distinct(), given, "left_semi").drop(SLOT)
    wanted, touched = _slotted(keys.select(*key), stored, key, slots)
    return stored.where(F.col(SLOT).isin(touched)).join(wanted, [SLOT, *key], "left_semi").drop(SLOT)
