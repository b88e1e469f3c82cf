"""Remove lines that repeat across documents, keeping each in the first document that holds it.

Only hashes of lines are moved. They are partitioned by range and sorted by hash,
document and line, so the first document of each line comes first and the others stream
past it. A line that fills many partitions is no burden: ranges also split by document,
and a partition only has to know whether its first line began in an earlier one. The
result is one compressed keep bitmap per document that loses lines, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tidewater.llm.texts import spare_name, staged
from tidewater.session import ensure_checkpoint_dir


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What two equal lines have in common; None if it is shorter than ``min_chars`` code points."""
    key = line.strip().lower()  # on bytes, both touch ASCII only
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per long enough line: its hash (h1, h2), the document's id and text hash, its place, the line count."""
    source = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    )
    schema = StructType(source.schema.fields[:2] + StructType.fromDDL("n_lines int, line int, h1 long, h2 long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts, places, digests = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                lines = (text.as_py() or b"").split(b"\n")
                for place, line in enumerate(lines):
                    if key := line_key(line, min_chars):
                        rows.append(row)
                        counts.append(len(lines))
                        places.append(place)
                        digests.append(xxh3_128_digest(key))
            hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(at), batch.column(1).take(at), pa.array(counts, pa.int32()),
                    pa.array(places, pa.int32()), pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()),
                ],
                names=schema.fieldNames(),
            )

    return source.mapInArrow(run, schema)


def continued_partitions(ordered: DataFrame) -> frozenset[int]:
    """Partitions whose first line hash is also the last one of the partition before.

    One row per partition reaches the driver.
    """
    ends = ordered.groupBy(F.spark_partition_id().alias("p")).agg(
        F.min(F.struct("h1", "h2")).alias("first"), F.max(F.struct("h1", "h2")).alias("last")
    )
    rows = sorted(ends.collect(), key=lambda r: r["p"])
    return frozenset(b["p"] for a, b in zip(rows, rows[1:]) if a["last"] == b["first"])


def later_occurrences(ordered: DataFrame) -> DataFrame:
    """The rows whose line an earlier document holds, from partitions sorted by hash and document."""
    continued = continued_partitions(ordered)
    source = ordered.select("id", "text_hash", "n_lines", "line", "h1", "h2", F.xxhash64("id").alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first = None, None
        began_before = TaskContext.get().partitionId() in continued
        for batch in batches:
            if not batch.num_rows:
                continue
            h1, h2, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in (4, 5, 6))
            new = np.ones(len(doc), bool)
            new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
            new[0] = (h1[0], h2[0]) != key
            if key is None:
                first = doc[0]
            start = np.maximum.accumulate(np.where(new, np.arange(len(doc)), -1))
            later = doc != np.where(start >= 0, doc[start], first)
            if began_before:  # an earlier partition holds the first document of this line
                same = np.cumsum(new) == (1 if key is None else 0)
                later |= same
                began_before = bool(same.all())
            key, first = (h1[-1], h2[-1]), doc[start[-1]] if start[-1] >= 0 else first
            yield pa.RecordBatch.from_arrays(batch.columns[:4], names=names).filter(pa.array(later))

    names = ["id", "text_hash", "n_lines", "line"]
    return source.mapInArrow(run, StructType(source.schema.fields[:4]))


def pack_keep(n_lines: int, dropped: np.ndarray) -> bytes:
    keep = np.ones(n_lines, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def unpack_keep(bitmap: bytes, n_lines: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines).astype(bool)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """A keep bitmap for each document that loses lines.

    Lines are compared without white space at the ends and with A-Z lower-cased; those
    of at least ``min_chars`` code points found in two or more documents stay only in
    the document with the smallest id. Returns the id, ``text_hash`` (``xxhash64`` of the
    text, which tells apart rows that share an id), ``n_lines`` and ``keep``, a
    compressed bitmap with one bit per line, for ``apply_keep_bitmaps``.

    Rows that share an id count as one document, and so do all rows with a null id,
    which come before all others. Null and empty texts are one empty line.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = staged(hashed_lines(docs, id_col, text_col, min_chars), "line-hashes")
    ordered = (
        hashed.repartitionByRange("h1", "h2", "id").sortWithinPartitions("h1", "h2", "id", "line").checkpoint()
    )
    dropped = later_occurrences(ordered).groupBy("id", "text_hash").agg(
        F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("lines")
    )
    schema = StructType([*dropped.schema.fields[:3], *StructType.fromDDL("keep binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [pack_keep(n.as_py(), lines.values.to_numpy()) for n, lines in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(keep, pa.binary())], names=schema.fieldNames())

    return dropped.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the lines that its bitmaps drop taken out of ``text_col``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of these
    names. A text that loses nothing is unchanged, a null one included.
    """
    rows = docs.drop("n_lines", "n_dropped")
    names = [spare_name(rows, n) for n in ("_id", "_hash", "_keep")]
    found = bitmaps.select(*[F.col(c).alias(n) for c, n in zip((id_col, "text_hash", "keep"), names)])
    same = rows[id_col].eqNullSafe(found[names[0]]) & (F.xxhash64(rows[text_col]) == found[names[1]])
    kept = rows.join(found, same, "left").drop(*names[:2])
    columns = kept.columns[:-1]
    at = columns.index(text_col)
    schema = StructType([*kept.schema.fields[:-1], *StructType.fromDDL("n_lines long, n_dropped long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, drops = [], [], []
            for text, bitmap in zip(batch.column(at), batch.column(len(columns))):
                text, bitmap = text.as_py(), bitmap.as_py()
                n = (text or "").count("\n") + 1
                lost = 0
                if bitmap is not None:
                    keep = unpack_keep(bitmap, n)
                    lost = n - int(keep.sum())
                    text = "\n".join([line for line, k in zip(text.split("\n"), keep) if k])
                texts.append(text)
                totals.append(n)
                drops.append(lost)
            arrays = [*batch.columns[: len(columns)], pa.array(totals, pa.int64()), pa.array(drops, pa.int64())]
            arrays[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    return kept.mapInArrow(run, schema)
