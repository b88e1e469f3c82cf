"""Find benchmark items inside documents by containment of their word shingles.

An item is contained in a document that holds at least 80 % of the item's distinct
five-word shingles, however long the document is. Items are partitioned by size, and
each is represented by its smallest shingle hashes (a MinHash sketch), as many as its
partition needs: a document that contains the item misses so few of its shingles that it
must hold one of the sketch. So the search over all documents looks only for sketch
hashes and overlooks nothing; the pairs it finds are then verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import broadcast_if_small, let, staged

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80


def shingles(df: DataFrame, text: Column, name: str = "shingles") -> DataFrame:
    """Add the hashes of each run of five words, or of all words if there are fewer.

    Words are letters and digits in lower case, so that case and punctuation don't
    matter. A text without words has no shingles.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    run = lambda w: lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])
    places = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))
    none = F.array().cast("array<bigint>")
    return df.withColumn(name, let(words, lambda w: F.when(F.size(w) > 0, F.transform(places(w), run(w))).otherwise(none)))


def item_shingles(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """One row per distinct shingle of an item: (item, hash, size, in_sketch).

    Sizes are partitioned by powers of two. The sketch of a partition has one more hash
    than its largest item may miss.
    """
    listed = shingles(items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")), F.col("text"))
    distinct = listed.where("item is not null").select("item", F.explode("shingles").alias("hash")).distinct()
    sizes = distinct.groupBy("item").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes")))).cast("long")
    may_miss = largest - F.ceil(largest * CONTAINED_PERCENT / F.lit(100))
    return sizes.withColumn("may_miss", may_miss).select(
        "item", F.size("hashes").alias("size"), "may_miss", F.posexplode("hashes").alias("rank", "hash")
    ).select("item", "hash", "size", (F.col("rank") <= F.col("may_miss")).alias("in_sketch"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Which items each document contains: the ids, ``n_shared``, ``n_shingles`` and ``containment``.

    One row per document id and item id with a containment of at least 0.8. Rows that
    share an id count as one text; rows with a null id are not searched. Texts without
    words contain nothing and are contained nowhere; one of fewer than five words is a
    single shingle, found only in a text of the same words. Empty tables give no rows.
    """
    parts = staged(item_shingles(items, item_col, item_text_col), "item-shingles")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    sketch = broadcast_if_small(parts.where("in_sketch").select("hash", "item"))
    found = shingles(texts, F.col("text")).select("doc", F.explode("shingles").alias("hash")).join(sketch, "hash")
    pairs = staged(found.select("doc", "item").distinct(), "candidate-items")

    candidates = texts.join(pairs.select("doc").distinct(), "doc", "left_semi")
    held = shingles(candidates, F.col("text")).select("doc", F.explode("shingles").alias("hash"))
    shared = held.join(broadcast_if_small(parts.select("hash", "item", "size")), "hash").join(pairs, ["doc", "item"], "left_semi")
    counted = shared.distinct().groupBy("doc", "item", "size").agg(F.count("*").alias("n_shared"))
    return counted.where(F.col("n_shared") * 100 >= F.col("size") * CONTAINED_PERCENT).select(
        F.col("doc").alias(id_col),
        F.col("item").alias(item_col),
        "n_shared",
        F.col("size").cast("long").alias("n_shingles"),
        (F.col("n_shared") / F.col("size")).alias("containment"),
    )
