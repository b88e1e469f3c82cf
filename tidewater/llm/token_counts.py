"""Count byte-pair tokens without producing them.

A chunk of text starts as one symbol per byte; each merge joins two neighbours and so
removes one symbol. The number of tokens is the number of bytes minus the number of
merges, so no token ids are built. Merges are applied lowest rank first from a heap over
a linked list of symbols, which takes n log n time for a chunk of any length.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts

#: How byte-level vocabularies cut a text before merging.
CHUNKS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Two white-space characters in a row, where cutting at single blanks would change the chunks.
DOUBLE_SPACE = re.compile(r"\s\s")
#: Distinct chunks remembered per Python process.
REMEMBERED = 700_000
#: The bits of a heap entry that hold a position.
POSITION = (1 << 40) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take the
    characters from code 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def tokens_after_merging(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> int:
    """Symbols left when no neighbouring pair can merge any more.

    ``ranks`` maps a pair to its rank, ``merged`` a rank to the symbol it makes. Lower
    ranks go first, and of equal ones the leftmost: a heap entry is the rank above the
    position, in one integer.
    """
    n = left = len(symbols)
    rank_of = ranks.get
    heap = [r << 40 | i for i, p in enumerate(zip(symbols, symbols[1:])) if (r := rank_of(p)) is not None]
    if not heap:
        return n
    heapify(heap)
    symbols.append(-1)  # stands after the last symbol and merges with nothing
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    while heap:
        entry = heappop(heap)
        i, rank = entry & POSITION, entry >> 40
        j = after[i]
        if rank_of((symbols[i], symbols[j])) != rank:
            continue  # one of the two has merged with another neighbour since
        symbols[i] = new = merged[rank]
        symbols[j] = -1
        after[i] = k = after[j]
        before[k] = i
        left -= 1
        if (r := rank_of((new, symbols[k]))) is not None:
            heappush(heap, r << 40 | i)
        h = before[i]
        if h >= 0 and (r := rank_of((symbols[h], new))) is not None:
            heappush(heap, r << 40 | h)
    return left


class _Remembered(dict):
    """A dictionary that computes missing values and starts anew when it is full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class TokenCounter:
    """Counts the tokens of texts under a byte-level vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.first = [vocab[s] for s in byte_symbols()]
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.chunk = _Remembered(self._chunk)
        self.word = _Remembered(self._word)

    def _chunk(self, chunk: str) -> int:
        return tokens_after_merging([self.first[b] for b in chunk.encode()], self.ranks, self.merged)

    def _chunks(self, text: str) -> int:
        chunk = self.chunk
        return sum([chunk[c] for c in CHUNKS.findall(text)])

    def _word(self, word: str) -> int:
        return self._chunks(word if word[:1] == "\n" else " " + word)

    def _plain(self, text: str) -> int:
        """Tokens of a text without added tokens.

        Where no two white-space characters meet, a chunk never spans the place before
        a blank or a line feed, so words are counted one by one and remembered.
        """
        if not text or DOUBLE_SPACE.search(text) or text[0].isspace():
            return self._chunks(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._chunks(first) + sum(map(self.word.__getitem__, rest))

    def count(self, text: str) -> int:
        """Tokens of ``text``; an added token's string counts as that one token."""
        if self.added is None or not self.added.search(text):
            return self._plain(text)
        return sum(map(self._plain, self.added.split(text))) + len(self.added.findall(text))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds ``limit`` tokens.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. The vocabulary
    is ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` unless ``tokenizer_file`` names
    another. One row per input row, repeated rows included; a null text counts as an
    empty one, with no tokens; a null id is passed through; other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def make():
        count = counter(path).count
        return lambda texts: [pa.array([count(t) if t else 0 for t in texts.to_pylist()], pa.int64())]

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    counted = map_texts(docs, {id_col: F.col(id_col), "n_bytes": size}, F.col(text_col), "n_tokens long", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
