"""Shared pieces of the text operators: scans, word columns, staging, Arrow-batched text functions."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tidewater
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_parquet_table

#: ASCII white space (blank, tab, line feed, vertical tab, form feed, carriage return), for Java patterns.
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text, unchanged: its longest runs without ASCII white space (null: none)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later uses neither recompute
    it nor depend on the executor that made it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` stored with a unique number for each row, and the name of that column."""
    key = spare_name(df, "row_number")
    return staged(df.withColumn(key, F.monotonically_increasing_id()), purpose), key


def map_texts(
    docs: DataFrame,
    keep: dict[str, Column],
    text: Column,
    fields: str,
    make: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Apply a function to Arrow batches of texts, one result row per document.

    ``keep`` names the columns passed through, ``fields`` the added ones (a DDL string).
    ``make`` runs once per task and returns the function from a text array to one
    array per added field.
    """
    source = docs.select(*[c.alias(n) for n, c in keep.items()], text.alias("_text"))
    kept = source.schema.fields[:-1]
    schema = StructType(kept + StructType.fromDDL(fields).fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            added = work(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *added], names=names)

    return source.mapInArrow(run, schema)


#: Rows up to which a table is copied to every task, at a few dozen bytes each.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for a broadcast join if it has at most ``rows`` rows.

    A larger one is left as it is, for Spark to join by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


@lru_cache(maxsize=1)
def _package_archive(application: str) -> str:
    root = Path(tidewater.__file__).parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='run-')}/{root.name}", "zip", root.parent, root.name)


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python tasks import it."""
    spark.sparkContext.addPyFile(_package_archive(spark.sparkContext.applicationId))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan ``documents`` for operators that may run Python on the executors."""
    send_package(spark)
    return read_parquet_table(spark, root, "documents")
