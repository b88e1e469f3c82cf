"""Cut a corpus into shards of limited size by extendible hashing.

Documents are hashed. A directory maps the leading bits of a hash to a shard; a shard that
exceeds its byte limit, and only such a shard, is split on one more bit. The directory is
computed from the bytes per hash prefix, and only prefixes that are still too large are
looked at again with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import broadcast_if_small, spare_name, staged

HASH_BITS = 64
#: Bits by which prefixes that are too large are looked at again.
STEP = 8


def prefix(hashed: Column, depth: Column | int) -> Column:
    """The leading ``depth`` bits of a 64-bit hash."""
    bits = F.lit(depth) if isinstance(depth, int) else depth
    moved = F.call_function("shiftrightunsigned", hashed, (F.lit(HASH_BITS) - bits).cast("int"))
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(moved)


def _split(cells: DataFrame, top: int, depth: int, limit: int) -> DataFrame:
    """The prefixes of ``top`` to ``depth`` bits to which splitting leads: (depth, prefix, bytes, rows).

    ``cells`` has the bytes and rows per prefix of ``depth`` bits, all below prefixes of
    ``top`` bits that have to be considered.
    """
    above = F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth")
    nodes = (
        cells.select("prefix", "bytes", "rows", above)
        .withColumn("prefix", F.call_function("shiftright", F.col("prefix"), F.lit(depth) - F.col("depth")))
        .groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    )
    split = nodes.where(F.col("bytes") > limit).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    parted = nodes.withColumn("parent", F.shiftright("prefix", 1)).join(split, ["depth", "parent"], "left_semi")
    reached = nodes.where(F.col("depth") == top).unionByName(parted.drop("parent"))
    return reached.where((F.col("bytes") <= limit) | (F.col("depth") == depth))


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The shards (depth, prefix, shard_bytes) for rows of (hash, bytes)."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS - 1, max(0, math.ceil(math.log2(max(total, 1) / limit))) + 3)
    top, rows, done = 0, sizes, None
    while True:
        cells = rows.groupBy(prefix(F.col("hash"), depth).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
        )
        leaves = staged(_split(cells, top, depth, limit), "shard-directory")
        too_large = (F.col("bytes") > limit) & (F.col("rows") > 1) & F.lit(depth < HASH_BITS - 1)
        fits = leaves.where(~too_large)
        done = fits if done is None else done.unionByName(fits)
        again = leaves.where(too_large).select("prefix")
        if again.isEmpty():
            return done.select("depth", "prefix", F.col("bytes").alias("shard_bytes"))
        rows = rows.join(again, prefix(F.col("hash"), depth) == again["prefix"], "left_semi")
        top, depth = depth, min(HASH_BITS - 1, depth + STEP)


def _assigned(docs: DataFrame, id_col: str, text_col: str, max_bytes: int) -> tuple[DataFrame, int]:
    """See ``assign_shards``; also the number of shards."""
    kept = docs.drop("shard", "n_bytes", "shard_bytes")
    hashed, depth, leading = (spare_name(kept, n) for n in ("_hash", "_depth", "_prefix"))
    rows = kept.select(
        "*",
        F.xxhash64(id_col, text_col).alias(hashed),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    sizes = staged(rows.select(F.col(hashed).alias("hash"), F.col("n_bytes").alias("bytes")), "text-sizes")
    directory = staged(shard_directory(sizes, max_bytes), "shards")
    counts = {r[0]: r[1] for r in directory.groupBy("depth").count().collect()}  # 64 at most
    names = F.when(F.col("depth") == 0, "all").otherwise(F.lpad(F.conv("prefix", 10, 2), F.col("depth"), F.lit("0")))
    shards = directory.select(F.col("depth").alias(depth), F.col("prefix").alias(leading), names.alias("shard"), "shard_bytes")
    placed = rows.withColumn(depth, F.explode(F.array(*map(F.lit, counts)) if counts else F.array(F.lit(0))))
    placed = placed.withColumn(leading, prefix(F.col(hashed), F.col(depth)))
    found = placed.join(broadcast_if_small(shards), [depth, leading])
    return found.drop(hashed, depth, leading), sum(counts.values())


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with the shard of each row and its size.

    Adds ``shard`` (the leading hash bits that name it, ``all`` if one shard holds
    everything), ``n_bytes`` (UTF-8 bytes of the text) and ``shard_bytes``, at most
    ``max_bytes``; they replace columns of these names. Only a single text above the
    limit, or rows equal in id and text, which no hash can part, make a larger shard.
    Null and empty texts have no bytes; null ids are hashed like any other; an empty
    table stays empty.
    """
    return _assigned(docs, id_col, text_col, max_bytes)[0]


def write_shards(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = 64 << 20
) -> DataFrame:
    """Write each shard of ``assign_shards`` as one Parquet file, in a folder ``shard=...``.

    There are as many writing tasks as shards, so that a task holds few of them at any
    corpus size. Returns the stored rows.
    """
    sharded, shards = _assigned(docs, id_col, text_col, max_bytes)
    sharded.repartition(max(shards, 1), "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
