"""Mine hard negatives: rows of other classes that are nearly as similar to an anchor as one of its own class.

Similarity is the inner product. Each vector is stored with the mean and the deviation of
its segments. For two vectors, the product of the means plus or minus the product of the
deviations bounds the inner product of a segment, and the sums over segments bound the
whole. Rows whose bounds rule them out for all anchors at hand are dropped, first with few long
segments, then with more short ones; only the rest is scored exactly.

All rows stream past the anchors, which are broadcast in waves of limited size, and
each task keeps only the best rows per anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import staged

#: Segments per vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Bytes of anchors that are broadcast at once.
WAVE_BYTES = 32 << 20
#: Anchors of one class compared with a batch of rows at once.
TOGETHER = 64


def segment_summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length."""
    width = vectors.shape[1]
    starts = np.unique(np.linspace(0, width, min(segments, width), endpoint=False).astype(int))
    root = np.sqrt(np.diff(starts, append=width))
    means = np.add.reduceat(vectors, starts, axis=1) / root
    squares = np.add.reduceat(vectors * vectors, starts, axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0))


def score_bounds(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner products of vectors with these summaries; scores are
    whole numbers, so a margin of one covers rounding."""
    middle, spread = a[0] @ b[0].T, a[1] @ b[1].T
    return middle - spread - 1, middle + spread + 1


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _usable(label: Column, vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return label.isNotNull() & vector.isNotNull() & F.forall(vector, finite)


def summarized(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> tuple[DataFrame, int]:
    """Stored rows (id, label, vector, summary) in fixed point, and the length of the vectors."""
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
        .where(F.col("id").isNotNull() & _usable(F.col("label"), F.col("vector")))
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    )
    rows = staged(rows.select("id", "row.*"), "vectors")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = F.concat(F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")), F.array_repeat(F.lit(0.0), width - F.size("vector")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(2), width)
            summary = np.hstack([part for s in SEGMENTS for part in segment_summary(values, s)])
            offsets = np.arange(len(values) + 1, dtype=np.int32) * summary.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(summary.ravel()))],
                names=["id", "label", "vector", "summary"],
            )

    source = rows.select("id", "label", padded.alias("vector"))
    stored = source.mapInArrow(run, "id long, label long, vector array<double>, summary array<double>")
    return staged(stored, "vector-summaries"), width


class Vectors:
    """Ids, labels, vectors and summaries of some rows as arrays, ordered by label and id."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int):
        order = np.lexsort([rows["id"].to_numpy(), rows["label"].to_numpy()])
        parts = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (rows["vector"], rows["summary"])]
        self.order, self.ids, self.labels = order, rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.values = matrix(parts[0], width)[order]
        summary = parts[1].flatten().to_numpy().reshape(len(order), -1)[order]
        sizes = [min(s, width) for s in SEGMENTS for _ in range(2)]
        columns = np.split(summary, np.cumsum(sizes)[:-1], axis=1)
        self.levels = list(zip(columns[::2], columns[1::2]))


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each group: highest score first, then smallest id."""
    order = np.lexsort([ids, -scores, groups])
    ranked = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


class Best:
    """The best ``k`` rows so far for each anchor and score range."""

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.anchors, self.low, self.high, self.same, self.k = anchors, low, high, same, k
        self.least = low.copy()  # what a row must score to matter
        self.found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # anchor and range, score, id

    def add(self, rows: Vectors) -> None:
        labels = self.anchors.labels
        for start in range(0, len(labels), TOGETHER):
            self._compare(slice(start, min(start + TOGETHER, len(labels))), rows)

    def _compare(self, part: slice, rows: Vectors) -> None:
        anchors, left = self.anchors, np.arange(len(rows.ids))
        allowed = (anchors.labels[part, None] == rows.labels) == self.same
        allowed &= anchors.ids[part, None] != rows.ids
        least, most = self.least[part].min(axis=1)[:, None], self.high[part].max(axis=1)[:, None]
        for ours, theirs in zip(anchors.levels, rows.levels):
            below, above = score_bounds((ours[0][part], ours[1][part]), (theirs[0][left], theirs[1][left]))
            left = left[(allowed[:, left] & (above >= least) & (below <= most)).any(axis=0)]
        scores = np.where(allowed[:, left], anchors.values[part] @ rows.values[left].T, -np.inf)
        for band in range(self.low.shape[1]):
            inside = np.where((scores >= self.least[part, band, None]) & (scores <= self.high[part, band, None]), scores, -np.inf)
            if inside.shape[1] > self.k:  # rows tied with the last of the best stay
                limit = np.partition(inside, -self.k, axis=1)[:, -self.k, None]
                at = np.nonzero((inside >= limit) & (inside > -np.inf))
            else:
                at = np.nonzero(inside > -np.inf)
            if len(at[0]):
                self._keep((at[0] + part.start) * self.low.shape[1] + band, inside[at], rows.ids[left[at[1]]])

    def _keep(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.isin(self.found[0], groups)
        new = [np.concatenate([old[touched], more]) for old, more in zip(self.found, (groups, scores, ids))]
        best = first_of_each(*new, self.k)
        new = [column[best] for column in new]
        self.found = [np.concatenate([old[~touched], more]) for old, more in zip(self.found, new)]
        full, n = np.unique(new[0], return_counts=True)
        last = new[1][np.searchsorted(new[0], full, side="right") - 1]
        full, last = full[n == self.k], last[n == self.k]
        self.least.reshape(-1)[full] = np.maximum(self.least.reshape(-1)[full], last)


def best_rows(rows: DataFrame, width: int, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best-scored rows of the same class or of others, for each anchor and score range.

    ``anchors`` are stored rows with ``ranges``, an array of as many (low, high) for each.
    Returns (anchor_id, range, rank, id, score).
    """
    size = 8 * (width + 2 * sum(SEGMENTS) + 12)
    waves = math.ceil(anchors.count() * size / WAVE_BYTES)
    found = None
    for wave in range(waves):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == wave)
        shared = rows.sparkSession.sparkContext.broadcast(chosen.toArrow())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            if not table.num_rows:
                return
            own = Vectors(table, width)
            ranges = table["ranges"].combine_chunks()
            bounds = [ranges.flatten().field(i).to_numpy().astype(float).reshape(table.num_rows, -1)[own.order] for i in (0, 1)]
            best = Best(own, *bounds, same, k)
            for batch in batches:
                best.add(Vectors(batch, width))
            groups, scores, ids = best.found
            at, band = np.divmod(groups, bounds[0].shape[1])
            whole = np.clip(scores, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
            columns = [own.ids[at], band.astype(np.int32), ids, whole]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "range", "id", "score"])

        part = staged(rows.mapInArrow(run, "anchor_id long, range int, id long, score long"), "best-rows")
        found = part if found is None else found.union(part)
        shared.unpersist()
    if found is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, range int, rank int, id long, score long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    ``anchors`` holds the ids of the anchors. Positives are the anchor's highest-scored
    other rows of its class; negatives are the highest-scored rows of other classes whose
    score is between the two ``percent`` of the positive's. Smaller ids come first among
    equal scores. Components are rounded down to multiples of ``1 / scale``, so that
    scores are whole numbers: inner products times ``scale`` squared.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; the result is exact. Ids and labels are integers. Rows without an id,
    a label or a vector, or with a null or non-finite component, take no part, nor do anchors
    that ``vectors`` lacks. Of rows that share an id, the one with the smallest label, then
    vector, counts. Shorter vectors, empty ones included, are filled up with zeros. Scores beyond 2**53
    are rounded. Other columns are ignored.
    """
    rows, width = summarized(vectors, id_col, vector_col, label_col, scale)
    wanted = anchors.select(F.col(id_col).cast("long").alias("id")).distinct()
    chosen = staged(rows.join(wanted, "id", "left_semi"), "anchors")
    everything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    near = staged(best_rows(rows, width, chosen.withColumn("ranges", everything), True, positives), "positives")

    low, high = (F.lit(p) * F.col("score") / 100 for p in percent)
    span = F.struct("rank", F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high"))
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(span)).alias("spans"))  # ``positives`` at most
    none = F.struct(F.lit(0).alias("rank"), F.lit(math.inf).alias("low"), F.lit(-math.inf).alias("high"))
    filled = F.concat("spans", F.array_repeat(none, F.lit(positives) - F.size("spans")))
    queries = chosen.join(ranges.select("id", F.transform(filled, lambda s: F.struct(s["low"], s["high"])).alias("ranges")), "id")
    far = best_rows(rows, width, staged(queries, "anchors"), False, negatives)

    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(far, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
