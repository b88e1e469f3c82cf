"""Find credentials in texts: known shapes, and random strings that a tokenizer cannot compress.

Ordinary words, names and paths take few tokens per character under a vocabulary learned
from text. A random key does not: it breaks into pieces of one or two characters. In long
runs of key characters, each stretch with a low characters-per-token ratio is therefore
reported, whatever readable text surrounds it, unless it is a digest or identifier of a
well-known form.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
#: A run of hexadecimal digits is taken whole, so it can only start where none stands before it.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED = 8

#: Characters that are judged together by their tokens.
STRETCH = 20
#: Runs long enough to judge.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: MD5, SHA-1, SHA-2 digests; UUIDs; numbers with separators (dates, phone and order numbers).
KNOWN_FORMS = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9/_=+-]+)",
    re.I | re.A,
)
#: Digests and UUIDs as a part of a run, such as in a path.
KNOWN_PART = re.compile(
    r"(?<![0-9a-z])(?:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    r"|[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})(?![0-9a-z])",
    re.I | re.A,
)
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, so that a run of any length takes time in proportion.
BLOCK = 1024


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ends(run: str, encoding: tiktoken.Encoding) -> list[int]:
    """Where each token of an ASCII string ends, after a leading 0."""
    blocks = [run[i : i + BLOCK] for i in range(0, len(run), BLOCK)]
    lengths = (len(encoding.decode_single_token_bytes(t)) for b in blocks for t in encoding.encode_ordinary(b))
    return list(accumulate(lengths, initial=0))


def random_stretches(run: str, encoding: tiktoken.Encoding, max_ratio: float) -> list[tuple[int, int]]:
    """(start, end) of the parts with too few characters per token: all of the run, or
    else the joined stretches of ``STRETCH`` characters, up to whole tokens."""
    ends = token_ends(run, encoding)
    if len(run) < max_ratio * (len(ends) - 1):
        return [(0, len(run))]
    found, last = [], 0
    for first, start in enumerate(ends):
        while last < len(ends) and ends[last] < start + STRETCH:
            last += 1
        if last == len(ends):
            break
        if ends[last] - start < max_ratio * (last - first):
            if found and start <= found[-1][1]:
                start = found.pop()[0]
            found.append((start, ends[last]))
    return found


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What spans cover together, as ranges that do not overlap, in order."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


def uncovered(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a range that none of the ordered spans covers."""
    for s, e in spans:
        if s < end and start < e:
            if start < s:
                yield start, s
            start = e
    if start < end:
        yield start, end


def spans_in(text: str, encoding: tiktoken.Encoding, max_ratio: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in code points, ordered by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = joined([(s, e) for _, s, e in found])
    starts, ends = [s for s, _ in known], [e for _, e in known]
    for m in CANDIDATE.finditer(text):
        if KNOWN_FORMS.fullmatch(m[0]):
            continue
        parts = [p.span() for p in KNOWN_PART.finditer(text, *m.span())]
        near = known[bisect_right(ends, m.start()) : bisect_left(starts, m.end())]
        for start, end in uncovered(*m.span(), joined(near + parts)):
            if end - start < STRETCH:
                continue
            for s, e in random_stretches(text[start:end], encoding, max_ratio):
                if not KNOWN_FORMS.fullmatch(text, start + s, start + e):
                    found.append(("random", start + s, start + e))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_file: str | None = None,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Secrets per document: the id and ``spans``, an array of (kind, start, end).

    Kinds: ``assign`` (a value given to a password-like name), ``access`` (an access key
    id), ``hex`` (a long hexadecimal run) and ``random`` (a stretch with fewer than
    ``max_chars_per_token`` characters per token that no other kind covers). Offsets
    count code points, the end is exclusive. ``ranks_file`` is a tiktoken rank file, by
    default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    One row per input row, repeated rows included; null and empty texts have no spans; a
    null id is passed through; other columns are ignored.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make():
        encoding = _encoding(path)

        def work(texts: pa.Array) -> list:
            rows = [
                [{"kind": k, "start": s, "end": e} for k, s, e in spans_in(t or "", encoding, max_chars_per_token)]
                for t in texts.to_pylist()
            ]
            return [pa.array(rows, span)]

        return work

    return map_texts(
        docs, {id_col: F.col(id_col)}, F.col(text_col),
        "spans array<struct<kind:string,start:int,end:int>>", make,
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order (none: the empty string)."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per known kind, a digest of their spans and all spans as text."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        id_col,
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
