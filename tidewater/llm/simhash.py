"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them. To find fingerprints at
two or fewer differing bits without comparing pairs, each is embedded as the counts of
set bits in its 16 segments of four bits. One differing bit moves one count by one, so
the Manhattan distance of the counts never exceeds the bit distance: two linked
fingerprints always share a cell of the grid of counts that each reaches in at most one
step. Cells reached by only one fingerprint are dropped. What is left is verified
exactly: two fingerprints are within two bits if and only if some 64-bit value is within
one bit of both, so fingerprints that share such a value are linked through it. No pairs
are formed, and a value is shared by at most 65 fingerprints.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.components import connected_components
from tidewater.llm.texts import map_texts, staged

SEED = 42
SEGMENTS = 16
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words (or of all words if there are fewer), A-Z lower-cased."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *[e + 1 for e in ends[:-1]]]
    last = ends[min(size, len(ends)) - 1 :]
    hashes = [xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, last)]
    return np.array(hashes, np.uint64)


def fingerprint(text: bytes, size: int) -> int:
    """The bits set in more than half of the shingle hashes, as a signed 64-bit integer."""
    hashes = shingle_hashes(text, size)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """The id and ``fingerprint`` (long) of each document; a text without words has fingerprint zero."""

    def make():
        def work(texts: pa.Array) -> list:
            return [pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())]

        return work

    return map_texts(docs, {id_col: F.col(id_col)}, F.col(text_col).cast("binary"), "fingerprint long", make)


def segment_counts(bits: Column) -> Column:
    """The number of set bits in each segment of four, in four bits each."""
    ones = F.lit(0x1111111111111111)
    parts = [F.shiftrightunsigned(bits, i).bitwiseAND(ones) for i in range(4)]
    return parts[0] + parts[1] + parts[2] + parts[3]


def reachable_cells(bits: Column) -> Column:
    """Cells at no or one step from the fingerprint's own."""
    own = segment_counts(bits)
    cells = [own]
    for s in range(SEGMENTS):
        count = F.shiftrightunsigned(own, 4 * s).bitwiseAND(F.lit(15))
        cells += [F.when(count < 4, own + F.lit(1 << 4 * s)), F.when(count > 0, own - F.lit(1 << 4 * s))]
    return F.filter(F.array(*cells), lambda c: c.isNotNull())


def values_within_a_bit(bits: Column, cell: Column) -> Column:
    """64-bit values in ``cell``, a reachable one, at no or one bit from the fingerprint ``bits``."""
    step = cell - segment_counts(bits)  # its size is the lowest bit of the segment that changes
    flips = F.array(*[F.shiftleft(F.abs(step), i) for i in range(4)])
    changing = F.filter(flips, lambda flip: (bits.bitwiseAND(flip) != 0) == (step < 0))
    return F.when(step == 0, F.array(bits)).otherwise(F.transform(changing, lambda flip: bits.bitwiseXOR(flip)))


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect exactly the nodes whose ``bits`` differ in two or fewer places.

    ``nodes`` has one row (node, bits) per distinct fingerprint. Each group of
    fingerprints around one value is linked to its smallest node, which joins the same
    components as all pairs would. Fingerprints are shuffled to their cells once; the
    cells with a single one are dropped where they arrive.
    """
    in_cell = Window.partitionBy("cell")
    shared = (
        nodes.select("node", "bits", F.explode(reachable_cells(F.col("bits"))).alias("cell"))
        .select("*", F.min("bits").over(in_cell).alias("lo"), F.max("bits").over(in_cell).alias("hi"))
        .where("lo <> hi")
    )
    around = shared.select("node", F.explode(values_within_a_bit(F.col("bits"), F.col("cell"))).alias("value"))
    groups = around.groupBy("value").agg(F.collect_list("node").alias("members")).where(F.size("members") > 1)
    return groups.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a <> b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Group documents linked by fingerprints at two or fewer differing bits.

    Returns the id, ``fingerprint`` (long) and ``component_id``, the smallest id
    reachable over links, itself included. One row per input row; rows that share an id
    count as one document; a null id takes part only through the ids of its exact
    fingerprint (null if there are none). Null, empty and blank texts have fingerprint
    zero and are linked like any other. Other columns are ignored.
    """
    printed = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = staged(
        printed.groupBy(F.col("fingerprint").alias("bits")).agg(F.min(id_col).alias("node")), "distinct-fingerprints"
    )
    roots = connected_components(fingerprint_links(nodes.where("node is not null")))
    labels = nodes.join(roots, "node", "left").select(
        F.col("bits").alias("fingerprint"), F.coalesce("root", "node").alias("component_id")
    )
    return printed.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def hex_digits(bits: Column) -> Column:
    """A 64-bit value as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
