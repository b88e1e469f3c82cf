"""One row per key: last-write-wins upserts and latest-per-key selection.

Both are written as a grouped ``max``/``min`` over a struct whose leading fields
are the ordering columns. That is an ordinary aggregate, so Spark combines rows
map-side before the shuffle: a key holding a third of all rows is reduced to one
row per task before it moves, instead of being sorted inside a single window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _pick(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    largest: bool,
) -> DataFrame:
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values])
    agg = F.max(ordered) if largest else F.min(ordered)
    return df.groupBy(*key).agg(agg.alias("_pick")).select(
        *key, *[F.col(f"_pick.{v}").alias(v) for v in values]
    )


def upsert_by_key(
    current: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    batch_wins: bool = True,
) -> DataFrame:
    """Merge ``batch`` into ``current`` so that each key keeps one row.

    Among all rows of a key the one with the greatest ``order`` wins. With
    ``batch_wins`` every batch row outranks every current row (the current table
    need not carry the order columns); otherwise only ``order`` decides, so a late
    batch row older than the stored one loses. Replaying the same batch gives the
    same table. Rows with a null key are rejected (left out). Returns the key, the
    order columns (so the result can be the ``current`` of a later merge) and the
    value columns of ``current`` (or of ``batch`` when there is no current table).
    """
    values = [c for c in batch.columns if c not in key and c not in order]
    parts = [batch.withColumn("_batch", F.lit(1))]
    if current is not None:
        values = [c for c in current.columns if c not in key and c not in order]
        cur = current
        for o in order:
            if o not in cur.columns:
                cur = cur.withColumn(o, F.lit(None).cast(batch.schema[o].dataType))
        parts.insert(0, cur.select(*key, *order, *values).withColumn("_batch", F.lit(0)))
    merged = parts[0].select(*key, *order, *values, "_batch")
    for p in parts[1:]:
        merged = merged.unionByName(p.select(*key, *order, *values, "_batch"))
    keyed = merged.where(_all_not_null(key))
    ranking = [F.col(o) for o in order]
    if batch_wins:
        ranking.insert(0, F.col("_batch"))
    return _pick(keyed, key, ranking, [*order, *values], largest=True)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    descending: bool = True,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (nulls last).

    With ``descending=False`` the smallest ``order`` wins instead. Ties are broken by
    the smallest ``tie_break`` values, then by the smallest remaining columns, so the
    pick never depends on row order; exact repeats collapse into one row. Nulls sort
    last in the ordering and in every tie-break column.

    A numeric or ascending order needs one grouped minimum. Text, dates and timestamps
    cannot be negated, so for them ties are settled within each (key, ``order``) first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    ties = list(tie_break or [])
    ties += [c for c in rest if c not in ties]
    o = F.col(order)
    smallest = [x for c in ties for x in (F.col(c).isNull(), F.col(c))]
    if descending and not isinstance(df.schema[order].dataType, NumericType):
        untied = _pick(df, [*keys, order], smallest, rest, largest=False)
        picked = _pick(untied, keys, [o.isNotNull(), o], [order, *rest], largest=True)
    else:
        primary = [o.isNull(), -o if descending else o]
        picked = _pick(df, keys, primary + smallest, [order, *rest], largest=False)
    return picked.select(*df.columns)
