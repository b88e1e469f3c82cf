"""Quality by language model: how well text known to be good predicts a document.

The model is an interpolated n-gram model over characters with modified Kneser-Ney
smoothing, trained on all trusted documents. Every character counts as itself, so the
n-gram tables grow with the corpus and its languages. They stay distributed: counts,
continuation counts, discounts and back-off weights are grouped counts and joins, sharded
by n-gram or context. Documents are scored in blocks: the different n-grams of a block are
joined with the model, and their probabilities go back to the block. A document's
perplexity is compared with a high quantile of the trusted documents of its language,
which are scored by a model that has not seen them.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import broadcast_if_small, staged
from tidewater.session import fresh_dir

#: Characters are UTF-16 units, so that an n-gram of four fills a 64-bit integer exactly.
ORDER = 4
UNIT_BITS = 16
UNITS = 1 << UNIT_BITS
#: Characters scored together: the more, the fewer n-grams per character go to the model and
#: back. A longer text is a block of its own.
BLOCK = 8_000_000
#: N-grams sorted at once.
RUN = 2_000_000


def gram_codes(text: str) -> np.ndarray:
    """The n-gram that ends at each UTF-16 unit, as an integer; line feeds stand before the text."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "replace"), np.uint16)
    n = len(units) - ORDER + 1
    codes = units[:n].astype(np.uint64)
    for i in range(1, ORDER):
        codes <<= np.uint64(UNIT_BITS)
        codes |= units[i : i + n]
    return codes.view(np.int64)


def gram_runs(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The n-grams of the texts, ``RUN`` or somewhat more at a time."""
    run, size = [], 0
    for text in texts:
        if text:
            run.append(gram_codes(text))
            size += len(run[-1])
        if size >= RUN:
            yield np.concatenate(run)
            run, size = [], 0
    if run:
        yield np.concatenate(run)


def half(text_col: str) -> Column:
    """The half of the corpus, 0 or 1, that a text belongs to; equal texts share one."""
    return F.pmod(F.xxhash64(text_col), F.lit(2)).cast("int")


def blocks_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where to cut texts into blocks: (start, end)."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text.as_py() or "")
        if i > start and size + length > BLOCK:
            yield start, i
            start, size = i, 0
        size += length
    if len(texts) > start:
        yield start, len(texts)


def count_grams(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each n-gram of the highest order in each half of the texts: (half, gram, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in (0, 1):
                texts = batch.column(1).filter(pa.array(batch.column(0).to_numpy() == k))
                for codes in gram_runs(texts.to_pylist()):
                    grams, n = np.unique(codes, return_counts=True)
                    halves = np.full(len(grams), k, np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(halves), pa.array(grams), pa.array(n)], names=["half", "gram", "n"])

    source = texts.select(half(text_col).alias("half"), text_col)
    return source.mapInArrow(run, "half int, gram long, n long").groupBy("half", "gram").agg(F.sum("n").alias("n"))


def suffix(order: int) -> Column:
    """An n-gram without its first character."""
    return F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * (order - 1)) - 1))


def context() -> Column:
    """An n-gram without its last character."""
    return F.call_function("shiftrightunsigned", F.col("gram"), F.lit(UNIT_BITS))


def continuations(counts: DataFrame, order: int) -> DataFrame:
    """For each n-gram of one order less, how many different characters precede it."""
    return counts.groupBy("half", suffix(order).alias("gram")).agg(F.count("*").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of one, two and more, from how many n-grams have counts of one to four."""
    n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]).first()
    if not (n1 and n2 and n3):
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    estimates = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(estimates, 1)]


def train(texts: DataFrame, text_col: str = "text") -> dict[int, tuple[DataFrame, DataFrame]]:
    """Two models, one of each half of the texts, as tables per order.

    The tables are (half, gram, seen), the discounted share of an n-gram among those of its
    context, and (half, context, backoff), the weight of the order below after a context.
    """
    counts, model = staged(count_grams(texts, text_col), "ngram-counts"), {}
    for order in range(ORDER, 0, -1):
        one, two, more = discounts(counts)
        less = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        rows = counts.select("half", "gram", "n", context().alias("context"), less.alias("less"))
        totals = rows.groupBy("half", "context").agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("backoff"))
        totals = staged(totals, "ngram-contexts")
        seen = rows.join(totals, ["half", "context"]).select("half", "gram", F.expr("(n - less) / total").alias("seen"))
        model[order] = staged(seen, "ngrams"), totals.drop("total")
        if order > 1:
            counts = staged(continuations(counts, order), "ngram-counts")
    return model


def probabilities(grams: DataFrame, model: dict[int, tuple[DataFrame, DataFrame]], order: int = ORDER) -> DataFrame:
    """The probability ``p`` of the last character of each n-gram after the others.

    ``grams`` has different rows (half, gram); ``half`` names the model that is asked. A
    model without any text holds all characters equally likely.
    """
    if order == 0:
        return grams.withColumn("p", F.lit(1 / UNITS))
    seen, backoffs = model[order]
    shorter = grams.select("half", suffix(order).alias("gram")).distinct()
    below = staged(probabilities(shorter, model, order - 1), "ngram-probabilities")
    below = below.select("half", F.col("gram").alias("suffix"), F.col("p").alias("below"))
    rows = grams.select("half", "gram", context().alias("context"), suffix(order).alias("suffix"))
    joined = rows.join(seen, ["half", "gram"], "left").join(backoffs, ["half", "context"], "left").join(below, ["half", "suffix"])
    return joined.select("half", "gram", F.expr("coalesce(seen, 0) + coalesce(backoff, 1) * below").alias("p"))


def text_blocks(docs: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """Documents packed into blocks: (block, half, rows, texts), ``texts`` compressed.

    ``half`` names the model that scores a block: the one of the half its texts are not in.
    """
    source = docs.select((1 - half(text_col)).alias("half"), F.struct(*keep).alias("rows"), F.col(text_col).alias("text"))
    rows_type = source.schema["rows"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in (0, 1):
                part = batch.filter(pa.array(batch.column(0).to_numpy() == k))
                for start, end in blocks_of(part.column(2)):
                    piece = part.slice(start, end - start)
                    rows = pa.concat_arrays([piece.column(1)])
                    sink = pa.BufferOutputStream()
                    options = pa.ipc.IpcWriteOptions(compression="zstd")
                    with pa.ipc.new_stream(sink, pa.schema([piece.schema.field(2)]), options=options) as writer:
                        writer.write_batch(piece.select([2]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([random.SystemRandom().getrandbits(63)]),
                            pa.array([k], pa.int32()),
                            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                            pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                        ],
                        names=["block", "half", "rows", "texts"],
                    )

    return source.mapInArrow(run, f"block long, half int, rows array<{rows_type}>, texts binary")


def unpacked(texts: bytes) -> list[str | None]:
    return pa.ipc.open_stream(texts).read_all().column(0).to_pylist()


def block_grams(blocks: DataFrame) -> DataFrame:
    """The different n-grams of each block: (block, half, gram)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, k, texts in zip(*batch.columns):
                runs = [np.unique(codes) for codes in gram_runs(unpacked(texts.as_py()))]
                grams = np.unique(np.concatenate([np.zeros(0, np.int64), *runs]))
                names = pa.repeat(block, len(grams))
                yield pa.RecordBatch.from_arrays([names, pa.repeat(k, len(grams)), pa.array(grams)], names=["block", "half", "gram"])

    return blocks.select("block", "half", "texts").mapInArrow(run, "block long, half int, gram long")


def perplexities(docs: DataFrame, model: dict[int, tuple[DataFrame, DataFrame]], keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the ``perplexity`` per character of each document (null without text).

    Each text is scored by the model of the half that it is not in. Texts are stored bucketed
    by block, so that they stay where they are while probabilities come to them.
    """
    spark, table = docs.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = text_blocks(docs, keep, text_col).write.format("parquet").bucketBy(buckets, "block")
    stored.option("path", fresh_dir(spark, "text-blocks")).saveAsTable(table)
    blocks = spark.table(table)
    asked = staged(block_grams(blocks), "block-ngrams")
    known = staged(probabilities(asked.select("half", "gram").distinct(), model), "ngram-probabilities")
    answers = asked.join(known, ["half", "gram"]).select("block", "gram", F.ln("p").cast("float").alias("log_p"))

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        grams, logs = answer["gram"].to_numpy(), answer["log_p"].to_numpy()
        order = np.argsort(grams)
        grams, logs = grams[order], logs[order]

        def perplexity(text: str | None) -> float | None:
            return float(np.exp(-logs[np.searchsorted(grams, gram_codes(text))].mean(dtype=np.float64))) if text else None

        rows = block["rows"].combine_chunks().flatten()
        found = [perplexity(t) for texts in block["texts"] for t in unpacked(texts.as_py())]
        return pa.table([*rows.flatten(), pa.array(found, pa.float64())], names=[*keep, "perplexity"])

    schema = docs.select(*keep, F.lit(None).cast("double").alias("perplexity")).schema
    left = blocks.select("block", "rows", "texts").groupBy("block")
    scored = staged(left.cogroup(answers.groupBy("block")).applyInArrow(score, schema), "perplexities")
    spark.sql(f"DROP TABLE {table}")
    return scored


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = 0.99,
) -> DataFrame:
    """Keep documents that a model of the trusted ones predicts well enough.

    ``trusted`` holds the ids of documents known to be good. Returns the id, the
    language, ``perplexity``, ``threshold`` and ``kept``. The threshold is the ``quantile`` of
    the trusted documents of the language (of all trusted ones where a language has none).
    Each half of the texts is scored by a model of the trusted ones in the other half, so no
    model has seen what it scores and trusted documents compare fairly with others.

    One row per input row; null and empty texts have no perplexity and are not kept; a
    null language is a language of its own; a null id is never trusted. With no trusted
    documents there is no threshold, and all texts are kept. Other columns are ignored.
    """
    ids = staged(trusted.select(F.col(id_col).alias("_trusted")).where("_trusted is not null").distinct(), "trusted")
    good = broadcast_if_small(ids)
    model = train(docs.join(good, docs[id_col] == good["_trusted"], "left_semi"), text_col)
    scored = perplexities(docs, model, [id_col, lang_col], text_col)
    known = scored.join(good, scored[id_col] == good["_trusted"], "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 100_000)
    overall = known.agg(limit).first()[0]
    limits = known.groupBy(F.col(lang_col).alias("_lang")).agg(limit.alias("threshold"))
    joined = scored.join(F.broadcast(limits), scored[lang_col].eqNullSafe(limits["_lang"]), "left")  # a row per language
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    return joined.select(id_col, lang_col, "perplexity", threshold.alias("threshold"), kept.alias("kept"))
