"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

A byte-pair segmentation has a local test: it is right if and only if merging any two
neighbouring pieces on their own gives back the same two. So the segmentation is the
one path through the lattice of pieces whose steps all pass the test, and a best path can
be found by a scan. With weight 0 for a step that passes and minus infinity for one that
fails, a chunk of text becomes a matrix in max-plus algebra: the weight of the best path
from each piece that may reach into the chunk to each piece that may reach out of it.
Matrices of neighbouring chunks combine associatively. Their running products tell each
chunk which piece it is entered by and left by; then every chunk traces its own pieces,
independently of the others.

Documents of ordinary length are encoded by the library, word by word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.texts import map_texts, staged

BLANK = "▁"  # stands for a blank in pieces
#: Texts of more characters are cut into chunks of this many.
GIANT = 100_000
CHUNK = 16_384
#: Words, or piece pairs, remembered per Python process: some 15 MB at most, since longer words are not.
REMEMBERED = 100_000
REMEMBERED_CHARS = 30

#: A piece as (start, end) in the text.
Span = tuple[int, int]


class Codec:
    """A SentencePiece byte-pair model that leaves texts unnormalized."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  A ") != f"{BLANK}ﬁ{BLANK}{BLANK}A{BLANK}":
            raise ValueError(f"{path} changes texts before encoding them")
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.ids = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not special(i)}
        self.longest = max(map(len, self.ids))
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self._bytes(i) for i in range(model.vocab_size())]
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _bytes(self, i: int) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return self.model.decode([i]).encode() if self.model.is_unknown(i) else self.model.id_to_piece(i).replace(BLANK, " ").encode()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers.

        No piece has a blank after another character, so a text is cut before single
        blanks and its words are looked up. A line feed is a piece of its own.
        """
        marked = text.replace("\n", " \n")
        if "  " in marked or BLANK in text or marked[:1] == " " or marked[-1:] == " ":
            return np.array(self.model.encode(text), np.int32).tobytes()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        words, found = self.words, []
        for word in marked.split(" "):
            if (ids := words.get(word)) is None:
                new = self.model.encode(word)
                ids = np.array(new[1:] if word[:1] == "\n" else new, np.int32).tobytes()
                if len(word) <= REMEMBERED_CHARS:
                    words[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the blank that encoding puts before a text is taken off again."""
        table = self.bytes
        return b"".join([table[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours merge first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def joins(self, left: str, right: str) -> bool:
        """Whether the two pieces may stand side by side."""
        if (ok := self.pairs.get((left, right))) is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            ok = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return ok

    def starting(self, text: str, at: int) -> Iterator[Span]:
        """The pieces that may start at a place; any single character is one."""
        yield at, at + 1
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.ids:
                yield at, end

    def across(self, text: str, border: int) -> list[Span]:
        """The pieces that may start before a border and end at or beyond it."""
        return [p for at in range(max(0, border - self.longest), border) for p in self.starting(text, at) if p[1] >= border]

    def paths(self, text: str, entries: list[Span], begin: int, end: int, trace: dict | None = None) -> dict[Span, np.ndarray]:
        """For each piece that leaves ``text[begin:end]``, the best path weight from each entry.

        ``trace`` collects each reached piece's predecessor.
        """
        at: dict[int, dict[Span, np.ndarray]] = {}
        for i, entry in enumerate(entries):
            weights = np.full(len(entries), -np.inf)
            weights[i] = 0
            at.setdefault(entry[1], {})[entry] = weights
        for place in range(begin, end):
            for last, weights in at.pop(place, {}).items():
                left = text[last[0] : last[1]]
                for piece in self.starting(text, place):
                    if left and not self.joins(left, text[piece[0] : piece[1]]):
                        continue
                    reached = at.setdefault(piece[1], {})
                    reached[piece] = np.maximum(reached[piece], weights) if piece in reached else weights
                    if trace is not None:
                        trace[piece] = last
        return {piece: w for reached in at.values() for piece, w in reached.items()}

    def ids_of(self, piece: str) -> list[int]:
        if (i := self.ids.get(piece)) is not None:
            return [i]
        return [self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]


#: The piece before the first one: empty, so that anything may follow it.
START: Span = (0, 0)


def borders(codec: Codec, text: str, begin: int, end: int, first: bool, last: bool) -> tuple[list[Span], list[Span]]:
    """The pieces by which a chunk can be entered and left; the text has a margin beyond both ends."""
    leaving = codec.across(text, end)
    return [START] if first else codec.across(text, begin), [p for p in leaving if p[1] == end] if last else leaving


def transfer_matrix(codec: Codec, text: str, begin: int, end: int, first: bool, last: bool) -> np.ndarray:
    """Best path weights of a chunk, from each piece it can be entered by to each it can be left by."""
    entries, exits = borders(codec, text, begin, end, first, last)
    reached = codec.paths(text, entries, begin, end)
    never = np.full(len(entries), -np.inf)
    return np.array([reached.get(p, never) for p in exits]).reshape(len(exits), len(entries)).T


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product with maximum for sum and sum for product."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """Which piece the best path leaves each chunk by, from the running products from both ends."""
    ahead = list(accumulate(matrices, max_plus))
    behind = list(accumulate(reversed(matrices), lambda done, m: max_plus(m, done)))[::-1]
    onward = [m.max(axis=1) for m in behind[1:]] + [np.zeros(matrices[-1].shape[1])]
    return [int(np.argmax(a[0] + b)) for a, b in zip(ahead, onward)]


def traced_ids(codec: Codec, text: str, begin: int, end: int, first: bool, last: bool, enter: int, leave: int) -> list[int]:
    """The ids of the pieces that start in a chunk, given how it is entered and left."""
    entries, exits = borders(codec, text, begin, end, first, last)
    trace: dict[Span, Span] = {}
    codec.paths(text, [entries[enter]], begin, end, trace)
    piece, found = exits[leave], []
    while piece != entries[enter]:
        found.append(codec.ids_of(text[piece[0] : piece[1]]))
        piece = trace[piece]
    return [i for ids in reversed(found) for i in ids]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def _encode_giants(docs: DataFrame, path: str) -> DataFrame:
    """(row, token_ids) of long texts, given as stored rows (key, row, text) with unique keys."""
    margin = codec(path).longest
    marked = docs.select("key", F.concat(F.lit(BLANK), F.replace("text", F.lit(" "), F.lit(BLANK))).alias("text"))
    places = F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(CHUNK)))
    cut = marked.select("key", "text", F.length("text").alias("n"), places.alias("place"))
    before = F.least("place", F.lit(margin))  # characters of margin in front of the chunk
    part = F.struct(
        F.substring("text", F.col("place") - before + 1, before + CHUNK + margin).alias("text"),
        before.alias("begin"),
        (before + F.least(F.lit(CHUNK), F.col("n") - F.col("place"))).alias("end"),
        (F.col("place") == 0).alias("first"),
        (F.col("place") + CHUNK >= F.col("n")).alias("last"),
    )
    chunks = staged(cut.select("key", "place", part.alias("part")).repartition("key", "place"), "text-chunks")

    @F.udf("struct<rows:int,weights:array<double>>")
    def matrix(p):
        weights = transfer_matrix(codec(path), *p)
        return len(weights), weights.ravel().tolist()

    @F.udf("array<struct<place:int,enter:int,leave:int>>")
    def states(parts):
        left = border_states([np.array(m["weights"]).reshape(m["rows"], -1) for _, m in parts])
        return [(place, enter, leave) for (place, _), enter, leave in zip(parts, [0, *left], left)]

    @F.udf("array<int>")
    def trace(p, enter, leave):
        return traced_ids(codec(path), *p, enter, leave)

    in_order = lambda column: F.array_sort(F.collect_list(F.struct("place", column)), lambda a, b: a["place"] - b["place"])
    scanned = chunks.select("key", "place", matrix("part").alias("m")).groupBy("key").agg(in_order("m").alias("parts"))
    borders_of = scanned.select("key", F.inline(states("parts")))
    traced = chunks.join(borders_of, ["key", "place"]).select("key", "place", trace("part", "enter", "leave").alias("ids"))
    ids = traced.groupBy("key").agg(in_order("ids").alias("parts")).select("key", F.flatten("parts.ids").alias("token_ids"))
    return docs.select("key", "row").join(ids, "key").select("row", "token_ids")


def model_path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ids_array(ids: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _giants(docs: DataFrame, columns: Sequence[str], text: Column, path: str, giant: int) -> DataFrame:
    """The named columns and ``token_ids`` of the texts of more than ``giant`` characters."""
    kept = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    giants = docs.where(F.length(text) > giant).select(kept.alias("row"), text.alias("text"))
    encoded = _encode_giants(staged(giants.withColumn("key", F.expr("uuid()")), "giant-texts"), path)
    return encoded.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)], "token_ids")


def encode(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    model_file: str | None = None,
    giant: int = GIANT,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The id, the columns ``extra`` and ``token_ids`` of each document, as the library gives them.

    ``model_file`` is a SentencePiece byte-pair model, by default ``piece_bpe_32k.model``
    in ``$TOKENIZER_DIR``. Texts of more than ``giant`` characters are encoded in
    parallel chunks. One row per input row, repeated rows included; null and empty texts
    have no ids; a null id is passed through; columns not named are ignored.
    """
    path, columns = model_path(model_file), [id_col, *extra]
    text = F.coalesce(F.col(text_col), F.lit(""))

    def make():
        encode_text = codec(path).encode
        return lambda texts: [ids_array([encode_text(t.as_py()) for t in texts])]

    short = map_texts(docs.where(F.length(text) <= giant), {c: F.col(c) for c in columns}, text, "token_ids array<int>", make)
    return short.union(_giants(docs, columns, text, path, giant))


def decode(encoded: DataFrame, ids_col: str = "token_ids", model_file: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ids as ``decoded``, which replaces a column of that name.

    A text comes back unchanged, except that U+2581, which the model uses for blanks,
    comes back as a blank. No ids and null give the empty text.
    """
    path = model_path(model_file)
    source = encoded.drop("decoded")
    at = source.columns.index(ids_col)
    schema = StructType([*source.schema.fields, *StructType.fromDDL("decoded string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = codec(path).decode
        for batch in batches:
            texts = [decode_ids(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def round_trip(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None, giant: int = GIANT
) -> DataFrame:
    """Encode documents and decode them again.

    Returns the id, ``n_tokens``, ``restored`` (whether decoding gave the text back) and
    ``token_ids``. See ``encode`` for odd rows; a null text restores as the empty one.
    """
    path = model_path(model_file)
    text = F.coalesce(F.col(text_col), F.lit(""))

    def make():
        own = codec(path)

        def work(texts: pa.Array) -> list:
            found, same = [], []
            for t in texts:
                t = t.as_py()
                found.append(own.encode(t))
                same.append(own.decode(np.frombuffer(found[-1], np.int32).tolist()) == t.replace(BLANK, " "))
            return [pa.array(same), ids_array(found)]

        return work

    short = map_texts(docs.where(F.length(text) <= giant), {id_col: F.col(id_col)}, text, "restored boolean, token_ids array<int>", make)
    hashed = docs.select(F.col(id_col), text.alias("_text"), F.xxhash64(F.replace(text, F.lit(BLANK), F.lit(" "))).alias("_hash"))
    giants = decode(_giants(hashed, [id_col, "_hash"], F.col("_text"), path, giant), model_file=model_file)
    checked = giants.select(id_col, (F.xxhash64("decoded") == F.col("_hash")).alias("restored"), "token_ids")
    return short.union(checked).select(id_col, F.size("token_ids").cast("long").alias("n_tokens"), "restored", "token_ids")
