"""Toxicity by clauses: who is insulted or threatened, and is it denied or only reported?

Words are sorted into a few classes: insults, threats, people, negations and verbs of
saying. Small weighted transducers each rewrite one pattern over these classes, such as "an
insult soon after a negation is a denied one". They are composed into one grammar, and the
best path through it says what kinds of abuse a clause holds. A document's score is a
logistic function of how often each kind occurs.

Insults are learned from labelled documents as beginnings of words that occur in many
different contexts of toxic documents and hardly in clean ones. So are the weights of the kinds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidewater.llm.texts import map_texts, staged

#: Words by class, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot moron stupid imbecile loser scum dumm idioten trottel abschaum connard débile crétin imbécile idiota estúpido imbécil",
    "threat": "kill hurt destroy shoot stab strangle töten umbringen erschießen tuer frapper étrangler matar golpear disparar",
    "target": "you your yourself he she they him her them people du dich dir ihr euch er sie leute tu toi te vous il elle ils elles tú te usted ustedes él ella ellos",
    "not": "not no never nobody isn aren don nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún",
    "said": "said says say wrote writes called calls quoted claimed sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó",
}
CLASS_OF = {word: kind for kind in ("target", "not", "said") for word in WORDS[kind].split()}

#: What a clause can hold, and what it adds to a score where labelled documents do not tell. Every
#: insult counts as one; that it is aimed, denied or reported changes its weight.
KINDS = {"insult": 3.0, "aimed insult": 2.0, "denied insult": -2.0, "reported insult": -2.0, "aimed threat": 5.0}
BASE = -2.5

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")

#: Labelled documents from which insults and weights are learned, at most about this many.
TRAINING_ROWS = 8_000
#: Lengths of the word beginnings that are judged, and how many can be learned.
SHORTEST, LONGEST = 4, 10
MAX_STEMS = 10_000
#: Documents and contexts in which an insult has to occur.
MIN_DOCS, MIN_CONTEXTS = 3, 8

#: An arc of a transducer: next state, what is written, weight.
Arc = tuple[int, str, float]


class After:
    """Rewrites ``word`` as ``becomes`` within ``reach`` words after ``trigger``."""

    def __init__(self, trigger: str, word: str, becomes: str, reach: int):
        self.trigger, self.word, self.becomes, self.reach = trigger, word, becomes, reach

    def arcs(self, state: int, symbol: str) -> list[Arc]:
        if symbol == self.trigger:
            return [(self.reach, symbol, 0.0)]
        written = self.becomes if state and symbol == self.word else symbol
        return [(max(state - 1, 0), written, float(written != symbol))]


class Before(After):
    """Rewrites ``word`` as ``becomes`` within ``reach`` words before ``trigger``.

    What follows is not known yet, so one path leaves the word as it is and another promises
    the trigger; a promise that is not kept ends the path.
    """

    def arcs(self, state: int, symbol: str) -> list[Arc]:
        if state:
            return [(0, symbol, 0.0)] if symbol == self.trigger else [(state - 1, symbol, 0.0)] if state > 1 else []
        return [(0, symbol, 0.0), (self.reach, self.becomes, 1.0)] if symbol == self.word else [(0, symbol, 0.0)]


#: Composed from left to right: each reads what the one before it writes.
GRAMMAR = (
    After("said", "insult", "reported insult", 8),
    After("not", "insult", "denied insult", 3),
    After("target", "insult", "aimed insult", 4),
    Before("target", "insult", "aimed insult", 4),
    After("target", "threat", "aimed threat", 4),
    Before("target", "threat", "aimed threat", 4),
)


@lru_cache(maxsize=1 << 16)
def composed_arcs(states: tuple[int, ...], symbol: str) -> list[tuple[tuple[int, ...], str, float]]:
    """The arcs of the composed grammar from a state of each transducer."""
    paths: list[tuple[tuple[int, ...], str, float]] = [((), symbol, 0.0)]
    for state, part in zip(states, GRAMMAR):
        paths = [((*to, nxt), out, w + more) for to, read, w in paths for nxt, out, more in part.arcs(state, read)]
    return paths


def clause_kinds(symbols: list[str]) -> Counter[str]:
    """The kinds of abuse on the best path of a clause, given the classes of its words."""
    best: dict[tuple[int, ...], tuple[float, Counter[str]]] = {(0,) * len(GRAMMAR): (0.0, Counter())}
    for symbol in symbols:
        reached: dict[tuple[int, ...], tuple[float, Counter[str]]] = {}
        for states, (weight, found) in best.items():
            for to, written, more in composed_arcs(states, symbol):
                if to not in reached or weight + more > reached[to][0]:
                    reached[to] = weight + more, found + Counter([written]) if written in KINDS else found
        best = reached
    promises = [i for i, part in enumerate(GRAMMAR) if isinstance(part, Before)]
    return max((path for states, path in best.items() if not any(states[i] for i in promises)), key=lambda p: p[0])[1]


class Finder:
    """Finds clauses with insults or threats and counts what kinds of abuse they hold."""

    def __init__(self, stems: list[str]):
        self.automaton = ahocorasick.Automaton()
        for kind, found in (("threat", WORDS["threat"].split()), ("insult", [*WORDS["insult"].split(), *stems])):
            for stem in found:
                self.automaton.add_word(stem, (kind, len(stem)))
        self.automaton.make_automaton()

    def kinds(self, text: str) -> Counter[str]:
        text, marked = text.lower(), {}
        for end, (kind, length) in self.automaton.iter(text):
            start = end - length + 1
            if not start or not WORD.match(text[start - 1]):
                marked[start] = kind
        found: Counter[str] = Counter()
        if marked:
            ends = [m.start() for m in CLAUSE_END.finditer(text)]
            for clause in sorted({bisect_right(ends, start) for start in marked}):
                begin, end = ends[clause - 1] + 1 if clause else 0, ends[clause] if clause < len(ends) else len(text)
                words = WORD.finditer(text, begin, end)
                found += clause_kinds([marked.get(m.start()) or CLASS_OF.get(m[0], "word") for m in words])
        return found


def count_kinds(docs: DataFrame, keep: dict[str, Column], text_col: str, stems: list[str]) -> DataFrame:
    """The columns ``keep`` and ``found``, how often each of ``KINDS`` occurs in a document (first all insults)."""
    shared = docs.sparkSession.sparkContext.broadcast(stems)

    def make():
        finder = Finder(shared.value)

        def work(texts: pa.Array) -> list:
            found = [finder.kinds(t.as_py() or "") for t in texts]
            rows = [[c.total() - c["aimed threat"], *(c[k] for k in list(KINDS)[1:])] for c in found]
            return [pa.array(rows, pa.list_(pa.int32()))]

        return work

    return map_texts(docs, keep, F.col(text_col), "found array<int>", make)


def stem_evidence(labelled: DataFrame) -> DataFrame:
    """How word beginnings are spread over rows of (toxic, text).

    Gives ``contexts`` (different words with neighbours) and ``docs`` in toxic documents, and
    ``clean``, the number of clean documents. Contexts are the same in copies of a document, so
    that many copies do not count as much evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean, contexts = Counter(), Counter(), set()
            for is_toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = WORD.findall((text.as_py() or "").lower())
                stems = {w[:n] for w in set(words) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
                (toxic if is_toxic else clean).update(stems)
                if is_toxic:
                    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                        context = xxh3_64_intdigest(f"{before} {word} {after}") >> 1
                        contexts.update((word[:n], context) for n in range(SHORTEST, min(len(word), LONGEST) + 1))
            rows = [(s, None, toxic[s], clean[s]) for s in toxic | clean] + [(s, c, 0, 0) for s, c in contexts]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["stem", "context", "docs", "clean"])

    spread = labelled.select("toxic", "text").mapInArrow(run, "stem string, context long, docs long, clean long")
    return spread.groupBy("stem").agg(
        F.count_distinct("context").alias("contexts"), F.sum("docs").alias("docs"), F.sum("clean").alias("clean")
    )


def learned_stems(labelled: DataFrame) -> list[str]:
    """Beginnings of words that mark toxic documents: each as long as all its words allow,
    and none that begins with another."""
    telling = (F.col("docs") >= MIN_DOCS) & (F.col("contexts") >= MIN_CONTEXTS) & (F.col("docs") >= 20 * F.col("clean"))
    rows = stem_evidence(labelled).where(telling).orderBy(F.desc("contexts"), "stem").limit(MAX_STEMS).collect()
    contexts = {r["stem"]: r["contexts"] for r in rows}
    cut_short = {s[:-1] for s in contexts if contexts.get(s[:-1]) == contexts[s]}
    whole = contexts.keys() - cut_short
    return sorted(s for s in whole if not any(s[:n] in whole for n in range(SHORTEST, len(s))))


def learned_weights(counted: DataFrame) -> tuple[float, list[float]]:
    """The base and the weight of each kind, from rows of (toxic, found).

    A kind that no labelled document holds keeps its set weight.
    """
    seen = counted.agg(F.count_distinct("toxic"), *[F.sum(F.col("found")[i]) for i in range(len(KINDS))]).first()
    if seen[0] < 2:
        return BASE, list(KINDS.values())
    features = array_to_vector(F.transform("found", lambda n: F.log1p(n.cast("double"))))
    rows = counted.select(F.col("toxic").cast("double").alias("label"), features.alias("features"))
    model = LogisticRegression(regParam=1e-3, standardization=False).fit(rows)
    return model.intercept, [float(w) if n else own for w, n, own in zip(model.coefficients, seen[1:], KINDS.values())]


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    threshold: float = 0.3,
) -> DataFrame:
    """The id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on, else 0) of each document.

    ``labels`` holds the ids of labelled documents and whether they are toxic (1 or 0). About
    ``TRAINING_ROWS`` of them are used, chosen by a hash of the id. Without labels of both
    kinds, listed insults and set weights are used.

    One row per input row, repeated rows included; null and empty texts score like any text
    without abuse; a null id is passed through and never matches a label, and null labels are
    ignored. If an id has several labels, the highest counts. Other columns are ignored.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_labelled")).agg(F.max(label_col).alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 20)) < math.ceil(share * (1 << 20))))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    labelled = staged(texts.join(chosen, F.col("_id") == F.col("_labelled")).select("toxic", "text"), "labelled-texts")

    stems = learned_stems(labelled)
    base, weights = learned_weights(staged(count_kinds(labelled, {"toxic": F.col("toxic")}, "text", stems), "labelled-kinds"))
    counted = count_kinds(docs, {id_col: F.col(id_col)}, text_col, stems)
    total = F.lit(base)
    for i, weight in enumerate(weights):
        total += weight * F.log1p(F.col("found")[i].cast("double"))
    scored = counted.select(id_col, (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
