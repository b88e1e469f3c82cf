"""Surrogate ids: consecutive, unique, and computed without a single-task window.

A global ``row_number()`` funnels every row through one task, and
``monotonically_increasing_id()`` leaves gaps. Instead the input is first written
to the shared folder (as Parquet, or as a reliable checkpoint when the ids must
follow an ordering), which fixes its partitions and the row order in each one even
if an executor is lost and a task reruns. Then only one number per
partition (its row count) is gathered, turned into running offsets, and broadcast
back; the broadcast holds one row per partition, a bound that does not grow with
the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir, fresh_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_surrogate_key_counted(
    df: DataFrame,
    name: str,
    start: int = 0,
    order: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """``with_surrogate_key`` that also returns how many ids it handed out."""
    spark = df.sparkSession
    # Both numbers are stored with the rows: a later scan may cut the files differently.
    placed = lambda rows: rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    )
    if order:
        ensure_checkpoint_dir(spark)
        tagged = placed(df.orderBy(*order)).checkpoint(eager=True)
    else:
        path = fresh_dir(spark, "surrogate-key")
        placed(df).write.mode("overwrite").parquet(path)
        tagged = spark.read.parquet(path)
    counts = sorted(tuple(r) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1))).collect())
    offsets, running = [], int(start)
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    table = spark.createDataFrame(offsets, "_pid int, _offset long")
    ids = tagged.join(F.broadcast(table), "_pid").withColumn(name, (F.col("_offset") + F.col("_row")).cast("long"))
    return ids.select(name, *df.columns), running - int(start)


def with_surrogate_key(
    df: DataFrame,
    name: str,
    start: int = 0,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` holding each value ``start`` .. ``start + n - 1`` exactly once.

    With ``order`` the ids follow that ordering (a range-partitioned sort first);
    without it, which row gets which id is open. An append passes the current
    maximum id plus one as ``start``. Only one count per partition reaches the
    driver; the offsets it derives are broadcast back.
    """
    return with_surrogate_key_counted(df, name, start, order)[0]
