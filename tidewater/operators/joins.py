"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    condition: Sequence[tuple[str, str]],
    buckets: int,
    how: str = "inner",
    distinct: bool = False,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` with every key spread over ``buckets`` salts.

    ``condition`` lists (left column, right column) pairs compared with ``=``. Each
    left row gets a salt from a hash of its own values (so a task retry gives the
    same salt), and every right row is copied once per salt. A hot key of the big
    left side is then split over ``buckets`` partitions instead of one, at the cost
    of ``buckets`` copies of the (smaller) right side. Only ``inner`` and
    ``left_semi``/``left_anti`` keep their meaning, since each left row meets every
    matching right row exactly once.

    The copies are never broadcast: Spark judges the right side by its size before copying, and
    would gather ``buckets`` times as much on the driver. With ``distinct`` repeated
    rows of the result are dropped where the join left them, side by side, without another shuffle.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"salting keeps {how!r} joins from matching correctly")
    salted_left = left.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)))
    salted_right = right.withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    cond: Column = salted_left[SALT] == salted_right[SALT]
    for lcol, rcol in condition:
        cond = cond & (salted_left[lcol] == salted_right[rcol])
    joined = salted_left.join(salted_right.hint("merge"), cond, how)
    if how == "inner":
        joined = joined.drop(salted_right[SALT])
    return (joined.distinct() if distinct else joined).drop(SALT)
