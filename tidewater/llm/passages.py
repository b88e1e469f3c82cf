"""Remove passages that recur anywhere in the corpus, every occurrence of them.

A passage recurs if a window of 35 consecutive words occurs at two or more places. Texts
are stored once in blocks of documents and stay there; the work has three steps:

1. *Narrow down.* Of the 8-word phrases in a window, the one with the smallest hash is
   its anchor. Equal windows have equal anchors, and few phrases are anchors. Anchors seen
   twice are noted in a bitmap of fixed size; only windows with such an anchor go on.
2. *Confirm.* The remaining windows are counted by a 64-bit hash; those seen twice recur.
   Runs of windows that are only ever copied as a whole are counted as one. The first place
   of each window stands for all of them, so that neighbouring windows form long passages,
   whose words are cut out of the corpus once.
3. *Locate.* Each block gets the passages confirmed for it, compiles them into an Aho-Corasick
   automaton over words and streams all its documents through it. What the automaton
   finds is removed, so words are compared and not only hashes. An automaton holds no more than
   its block repeats, however large the corpus is.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tidewater.llm.texts import staged
from tidewater.session import fresh_dir

#: Odd multipliers of the two rolling hashes and of the order in which anchors are chosen.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ORDER = np.uint64(0xD6E8FEB86659FD93)
#: Words of a block, which are hashed or matched at once. A longer document is a block of its own
#: and is cut into overlapping slices.
BLOCK_WORDS = 1 << 19
#: A place is a block's number followed by this many bits for the word within the block.
PLACE_BITS = 30
#: Bits for the blocks of one input partition, below the partition's number. An Arrow batch gives at least
#: one block, so a partition of more than 8,192 batches (some 80 million rows) fails and must be split.
SEQUENCE_BITS = 13
#: Passages are cut where their first place crosses a multiple of this many words.
PIECE = 1 << 10
#: Bits of the broadcast bitmap of recurring anchors (16 MB), at any corpus size.
BITMAP_BITS = 27
CHUNK_BITS = 20
#: Keys that hold more than one in so many rows are joined by a broadcast; there are fewer than this.
HOT_SHARE = 1000


def rolling(values: np.ndarray, size: int, base: int) -> np.ndarray:
    """A polynomial hash of every ``size`` consecutive values, by doubling."""
    out, done, step, rest = None, 0, 1, size
    while rest:
        factor = np.uint64(pow(base, step, 1 << 64))
        if rest & 1:
            out = values if out is None else out[: len(values) - done] * factor + values[done:]
            done += step
        rest >>= 1
        if rest:
            values = values[:-step] * factor + values[step:]
            step *= 2
    return out


def sliding(values: np.ndarray, size: int, least: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``size`` consecutive values, by doubling."""
    step = 1
    while 2 * step <= size:
        values = least(values[:-step], values[step:])
        step *= 2
    return least(values[: len(values) - (size - step)], values[size - step :]) if size > step else values


def anchors(words: np.ndarray, ends: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For concatenated documents: which windows lie within one document, each window's
    anchor, and the hashes of the phrases that are anchors, one for each place."""
    phrases = rolling(words, phrase, BASES[0]) * ORDER
    phrases ^= phrases >> np.uint64(32)
    per_window = window - phrase + 1
    least = sliding(phrases, per_window, np.minimum)
    lengths = np.diff(ends, prepend=0)
    inside = np.arange(len(least)) + window <= np.repeat(ends, lengths)[: len(least)]
    padded = np.zeros(len(least) + 2 * (per_window - 1), np.uint64)
    padded[per_window - 1 : len(padded) - per_window + 1] = np.where(inside, least, 0)
    chosen = phrases == sliding(padded, per_window, np.maximum)
    return inside, least, phrases[chosen]


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents packed into stored blocks: (block, ids, texts).

    ``texts`` holds a line of words for each document, compressed. The files are bucketed by
    block, so that what is joined to the blocks moves and the texts do not.
    """
    spark, table = docs.sparkSession, f"passage_blocks_{uuid.uuid4().hex}"
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        numbers = iter(range(partition << SEQUENCE_BITS, (partition + 1) << SEQUENCE_BITS))

        def block(ids: pa.Array, lines: list[bytes]) -> pa.RecordBatch:
            ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays([ids]))
            texts = pa.array([zstandard.compress(b"\n".join(lines))], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([next(numbers)]), ids, texts], names=["block", "ids", "texts"])

        for batch in batches:
            start, size, lines = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                words = (text.as_py() or b"").split()
                if lines and size + len(words) > BLOCK_WORDS:
                    yield block(batch.column(0).slice(start, i - start), lines)
                    start, size, lines = i, 0, []
                lines.append(b" ".join(words))
                size += len(words)
            if lines:
                yield block(batch.column(0).slice(start), lines)

    ids = source.schema["id"].dataType.simpleString()
    blocks = source.mapInArrow(run, f"block long, ids array<{ids}>, texts binary")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = blocks.write.format("parquet").bucketBy(buckets, "block").option("path", fresh_dir(spark, "passage-blocks"))
    stored.saveAsTable(table)
    blocks = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the name goes; the files stay
    return blocks


def block_words(texts: bytes) -> tuple[list[bytes], np.ndarray]:
    """All words of a block, and where each of its documents ends."""
    words, ends = [], []
    for line in zstandard.decompress(texts).split(b"\n"):
        words += line.split()
        ends.append(len(words))
    return words, np.array(ends)


def hashed_slices(texts: bytes, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word hashes of a block in slices: (hashes, ends of documents, first word).

    Slices overlap by one word less than a window, so that each window lies in exactly one.
    """
    words, ends = block_words(texts)
    for first in range(0, len(words) - window + 1, BLOCK_WORDS):
        part = words[first : first + BLOCK_WORDS + window - 1]
        yield np.fromiter(map(xxh3_64_intdigest, part), np.uint64, len(part)), np.clip(ends - first, 0, len(part)), first


def recurring_anchors(blocks: DataFrame, window: int, phrase: int) -> np.ndarray:
    """A bitmap of the slots to which two or more anchors hash.

    It takes ``2 ** BITMAP_BITS`` bits however large the corpus is. More anchors fill more
    slots, so that more windows go on to be counted; none that recurs is ever missed.
    """
    mask = np.uint64((1 << BITMAP_BITS) - 1)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch.column(0):
                for words, ends, _ in hashed_slices(texts.as_py(), window):
                    found = anchors(words, ends, window, phrase)[2] & mask
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32))], names=["slot"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for slots_of in batch.column(1):
                chunk = np.zeros(1 << CHUNK_BITS, bool)
                chunk[slots_of.values.to_numpy() & ((1 << CHUNK_BITS) - 1)] = True
                bits.append(np.packbits(chunk, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["chunk", "bits"])

    twice = blocks.select("texts").mapInArrow(slots, "slot int").groupBy("slot").count().where("count > 1")
    chunks = twice.groupBy(F.shiftright("slot", CHUNK_BITS).alias("chunk")).agg(F.collect_list("slot").alias("slots"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    size = 1 << (CHUNK_BITS - 3)
    for row in chunks.mapInArrow(pack, "chunk int, bits binary").toLocalIterator():
        bitmap[row["chunk"] * size : (row["chunk"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def candidate_runs(blocks: DataFrame, window: int, phrase: int) -> DataFrame:
    """Runs of consecutive windows with one anchor that may recur.

    Gives the ``place`` of the first window, their number ``length``, the ``anchor``, a hash of
    the whole ``content``, whether windows repeat within the run (``periodic``) and the
    ``hashes`` of all windows.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(recurring_anchors(blocks, window, phrase))
    mask = np.uint64((1 << BITMAP_BITS) - 1)

    def runs(block: int, words: np.ndarray, ends: np.ndarray, first: int) -> pa.RecordBatch:
        bitmap = shared.value
        inside, least, _ = anchors(words, ends, window, phrase)
        slot = least & mask
        hit = inside & (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(hit)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]])
        begin = np.flatnonzero(new)
        offsets = np.append(begin, len(at)).astype(np.int32)
        each = rolling(words, window, BASES[1])[at]
        n = np.diff(offsets)
        # The first and last window overlap or touch, and so fix what is between them.
        content = (each[begin] * ORDER + each[offsets[1:] - 1]) * ORDER + n.astype(np.uint64)
        run_of = np.repeat(np.arange(len(begin)), n)
        order = np.lexsort((each, run_of))
        same = (np.diff(run_of[order]) == 0) & (np.diff(each[order]) == 0)
        periodic = np.zeros(len(begin), bool)
        periodic[run_of[order][1:][same]] = True
        periodic |= n > window  # only a text that repeats one phrase has so long a run
        columns = {
            "place": pa.array((block << PLACE_BITS) + first + at[begin]),
            "length": pa.array(n.astype(np.int32)),
            "anchor": pa.array(least[at[begin]].view(np.int64)),
            "content": pa.array(content.view(np.int64)),
            "periodic": pa.array(periodic),
            "hashes": pa.ListArray.from_arrays(pa.array(offsets), pa.array(each.view(np.int64))),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(*batch.columns):
                for part in hashed_slices(texts.as_py(), window):
                    yield runs(block.as_py(), *part)

    fields = "place long, length int, anchor long, content long, periodic boolean, hashes array<long>"
    return blocks.select("block", "texts").mapInArrow(run, fields)


def join_spread(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """The stored ``rows`` joined to the stored, unique ``keys``, whose column ``n`` counts their rows.

    The rows of a key with a large share of them all stay where they are and are never
    gathered in one task; only the others are shuffled.
    """
    hot = F.col("n") > rows.count() / HOT_SHARE
    often = F.broadcast(keys.where(hot).drop("n"))
    others = rows.join(often.select(key), key, "left_anti").join(keys.where(~hot).drop("n"), key)
    return rows.join(often, key).unionByName(others)


def recurring_windows(blocks: DataFrame, window: int, phrase: int) -> DataFrame:
    """The windows that also start elsewhere, ``length`` in a row from ``place``, and the first
    place ``source`` at which the same words stand.

    Equal windows have equal anchors. Where all runs of an anchor are copies of one another, as
    within a copied passage, they recur as a whole; only at its edges, where runs differ,
    windows are counted one by one.
    """
    runs = staged(candidate_runs(blocks, window, phrase), "window-runs")
    kinds = staged(
        runs.groupBy("anchor").agg(
            F.count("*").alias("n"), F.min("place").alias("source"),
            F.min("content").alias("lo"), F.max("content").alias("hi"), F.max("periodic").alias("periodic"),
        )
        .select("anchor", ((F.col("lo") != F.col("hi")) | F.col("periodic")).alias("mixed"), "source", "n")
        .where("mixed or n > 1"),
        "anchors",
    )
    copied, mixed = kinds.where("not mixed").drop("mixed"), kinds.where("mixed").drop("mixed", "source")
    whole = join_spread(runs.select("place", "length", "anchor"), copied, ["anchor"]).select("place", "length", "source")
    single = join_spread(runs.select("place", "hashes", "anchor"), mixed, ["anchor"]).select(
        "place", F.posexplode("hashes").alias("offset", "hash")
    )
    windows = staged(single.select((F.col("place") + F.col("offset")).alias("place"), "hash"), "windows")
    confirmed = windows.groupBy("hash").agg(F.count("*").alias("n"), F.min("place").alias("source")).where("n > 1")
    alone = join_spread(windows, staged(confirmed, "recurring-windows"), ["hash"])
    return whole.unionByName(alone.select("place", F.lit(1).alias("length"), "source"))


def passages_by_block(windows: DataFrame) -> DataFrame:
    """The different passages of each block: (block, source, length), ``length`` windows from ``source``.

    Neighbouring windows whose sources are neighbours too form one passage.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for listed in batch.column(0):
                place, length, source = (listed.values.field(i).to_numpy() for i in range(3))
                order = np.argsort(place)
                place, length, source = place[order], length[order].astype(np.int64), source[order]
                new = np.ones(len(place), bool)
                new[1:] = (place[1:] != place[:-1] + length[:-1]) | (source[1:] != source[:-1] + length[:-1])
                new[1:] |= source[1:] // PIECE != source[:-1] // PIECE
                begin = np.flatnonzero(new)
                found = np.unique(np.stack([source[begin], np.add.reduceat(length, begin)]), axis=1)
                block = np.full(found.shape[1], place[0] >> PLACE_BITS)
                columns = [pa.array(block), pa.array(found[0]), pa.array(found[1].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "source", "length"])

    near = F.shiftright("place", BLOCK_WORDS.bit_length() - 1)
    lists = windows.groupBy(near).agg(F.collect_list(F.struct("place", "length", "source")).alias("windows"))
    return lists.select("windows").mapInArrow(run, "block long, source long, length int")


def cut_passages(blocks: DataFrame, asked: DataFrame, window: int) -> DataFrame:
    """The different passages ``asked`` for (source, length, n), with their ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, listed in zip(*batch.columns):
                words, _ = block_words(texts.as_py())
                source, length = (listed.values.field(i).to_numpy() for i in (0, 1))
                first = source & ((1 << PLACE_BITS) - 1)
                cut = [b" ".join(words[f : f + n + window - 1]) for f, n in zip(first.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*listed.values.flatten(), pa.array(cut, pa.binary())], names=["source", "length", "n", "words"]
                )

    lists = asked.groupBy(F.shiftright("source", PLACE_BITS).alias("block")).agg(
        F.collect_list(F.struct("source", "length", "n")).alias("asked")
    )
    return blocks.join(lists, "block").select("texts", "asked").mapInArrow(run, "source long, length int, n long, words binary")


def confirmed_passages(blocks: DataFrame, window: int, phrase: int) -> DataFrame:
    """What each block has to look for: (block, own, sent).

    ``own`` lists passages whose first place is in the block itself, as (source, length), and
    ``sent`` the words of those that come from other blocks.
    """
    passages = staged(passages_by_block(recurring_windows(blocks, window, phrase)), "passages")
    at_home = F.shiftright("source", PLACE_BITS) == F.col("block")
    away = passages.where(~at_home)
    asked = away.groupBy("source", "length").agg(F.count("*").alias("n"))
    words = staged(cut_passages(blocks, asked, window), "passage-words")
    sent = join_spread(away, words, ["source", "length"]).select("block", F.lit(None).alias("own"), "words")
    own = passages.where(at_home).select("block", F.struct("source", "length").alias("own"), F.lit(None).alias("words"))
    return own.unionByName(sent).groupBy("block").agg(F.collect_list("own").alias("own"), F.collect_list("words").alias("sent"))


def as_letters(words: list[bytes], codes: dict[bytes, int]) -> str:
    """One character per word, so that the automaton steps from word to word."""
    letters = np.fromiter(map(codes.__getitem__, words), np.uint32, len(words))
    letters[letters >= 0xD800] += 0x800  # surrogates are no characters
    return letters.tobytes().decode("utf-32-le")


def located(words: list[bytes], ends: np.ndarray, passages: Iterable[list[bytes]], step: int = BLOCK_WORDS) -> np.ndarray:
    """Which ``words`` of documents with these ``ends`` belong to one of the ``passages``.

    An automaton of the passages reads the words, ``step`` at a time and as many more as the
    longest passage has. No passage is found across the end of a document.
    """
    passages = list(passages)
    change = np.zeros(len(words) + 1, np.int64)
    longest = max(map(len, passages), default=0)
    for first in range(0, len(words) if passages else 0, step):
        codes = defaultdict(count(1).__next__)
        text = as_letters(words[first : first + step + longest - 1], codes)
        codes.default_factory = None
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages:
            try:
                automaton.add_word(as_letters(passage, codes))
            except KeyError:  # a word that these documents lack
                continue
        if not len(automaton):
            continue
        automaton.make_automaton()
        found = np.array(list(automaton.iter(text)), np.int64).reshape(-1, 2)
        stop = found[:, 0] + 1 + first
        start = stop - found[:, 1]
        whole = np.searchsorted(ends, start, side="right") == np.searchsorted(ends, stop - 1, side="right")
        np.add.at(change, start[whole], 1)
        np.add.at(change, stop[whole], -1)
    return np.cumsum(change[:-1]) > 0


def remove_recurring(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, phrase: int = 8
) -> DataFrame:
    """Each document without the words that recurring windows of ``window`` words cover.

    Words are runs without ASCII white space, compared unchanged. Returns the id,
    ``kept_text`` (the words left, joined by one blank), ``n_words`` and ``n_removed``.
    One row per input row; identical rows are repeats of each other; null and empty texts
    have no words; a null id is passed through; other columns are ignored.
    """
    blocks = text_blocks(docs, id_col, text_col)
    source = blocks.join(confirmed_passages(blocks, window, phrase), "block", "left").select("ids", "texts", "own", "sent")
    fields = StructType.fromDDL("kept_text binary, n_words long, n_removed long").fields
    schema = StructType([docs.select(F.col(id_col).alias("id")).schema["id"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, own, sent in zip(*batch.columns):
                words, ends = block_words(texts.as_py())
                passages = [words.as_py().split() for words in sent.values] if sent.is_valid else []
                for place in own.as_py() or []:
                    first = place["source"] & ((1 << PLACE_BITS) - 1)
                    passages.append(words[first : first + place["length"] + window - 1])
                gone = located(words, ends, passages)
                starts = np.append(0, ends[:-1])
                lost = np.diff(np.append(0, np.cumsum(gone))[np.append(0, ends)])
                kept = [
                    b" ".join([w for w, g in zip(words[a:b], gone[a:b].tolist()) if not g] if n else words[a:b])
                    for a, b, n in zip(starts.tolist(), ends.tolist(), lost.tolist())
                ]
                columns = [ids.values, pa.array(kept, pa.binary()), pa.array(ends - starts), pa.array(lost)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    out = source.mapInArrow(run, schema)
    return out.select(F.col("id").alias(id_col), F.col("kept_text").cast("string").alias("kept_text"), "n_words", "n_removed")
