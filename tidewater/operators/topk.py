"""Top-k by a measure with deterministic tie breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int | None, tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows by ``measure`` descending, ties by ``tie_break`` ascending (nulls last), keeping ``k`` rows.

    ``k=None`` keeps the whole ranking. With a limit Spark plans a
    ``TakeOrderedAndProject``: each task keeps its own best ``k`` rows and only
    those reach the final merge.
    """
    ordered = df.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in tie_break])
    return ordered if k is None else ordered.limit(k)
