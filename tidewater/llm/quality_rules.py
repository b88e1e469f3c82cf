"""Rule-based quality filter whose rules run in the order that saves most work.

A document is rejected by the first rule that it breaks, and later rules are not
evaluated for it. So rules that reject much for little time should come first. Both are
measured on a sample of the documents; the order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import let, words_of

#: Texts on which cost and selectivity are measured, and the most characters that one of them has.
SAMPLE_ROWS = 500
SAMPLE_CHARS = 20_000
#: How often each rule is timed, over how many copies of the sample.
TIMES = 2
COPIES = 8
#: Differences below this are noise.
LEAST_SECONDS = 0.01
WINDOW = 3


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def symbol_count(text: Column) -> Column:
    return F.size(F.split(text, r"[#*$%&|<>]")) - 1


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    return let(lines_with_words(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text.

    Windows are hashed; where all differ, nothing repeats. Otherwise they are sorted by
    hash and place, so that equal ones are neighbours, and each repeated window adds the
    words that the one before it does not cover.
    """

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def repeated_places(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        same = lambda s, i, x: F.coalesce(F.get(s, i)["hash"] == x["hash"], F.lit(False))
        return let(
            ordered,
            lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: same(s, i - 1, x) | same(s, i + 1, x)), lambda x: x["at"])),
        )

    def covered(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"), at.alias("last")),
            lambda a: a["n"],
        )

    counted = let(words, lambda w: let(
        hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(repeated_places(h)))
    ))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(counted)


@dataclass(frozen=True)
class Rule:
    """``rejects`` gives, from the text and its words, whether the rule rejects a document."""

    name: str
    rejects: Callable[[Column, Column], Column]


#: Too short, and mostly repeated phrases.
BASE_RULES = (
    Rule("few words", lambda text, words: F.size(words) < 50),
    Rule("repeated phrases", lambda text, words: 100 * repeated_words(words) > 50 * F.size(words)),
)
#: Markup and tables, shouting, repeated lines, and words of unlikely length.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda text, words: 10 * symbol_count(text) > F.size(words)),
    Rule("capitals", lambda text, words: 2 * (F.size(F.split(text, r"\p{Lu}")) - 1) > word_chars(words)),
    Rule("duplicate lines", lambda text, words: 2 * duplicate_lines(text) > F.size(lines_with_words(text))),
    Rule("word length", lambda text, words: ~word_chars(words).between(3 * F.size(words), 12 * F.size(words))),
)


def order_by_yield(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text", rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules ordered by rejections per second on a sample of ``rows`` documents.

    A rule's time is the shortest of several runs over copies of the sample, less that of a
    rule that does nothing, so that it does not tell how long Spark takes to start a job.
    Spark reads only as many partitions as the sample needs. Very long texts are left out
    of it, which bounds its size.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    first = docs.select(text.alias("text")).where(F.length("text") <= SAMPLE_CHARS).take(rows)
    sample = docs.sparkSession.createDataFrame(first, "text string").withColumn("words", words_of(F.col("text"))).persist()
    try:
        sample.count()
        copies = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))

        def timed(rejects: Column) -> tuple[float, int]:
            runs = []
            for _ in range(TIMES):
                began = time.perf_counter()
                rejected = copies.agg(F.count_if(rejects)).first()[0]
                runs.append((time.perf_counter() - began, rejected))
            return min(runs)

        timed(F.col("copy") < 0)
        idle, _ = timed(F.col("copy") < 0)
        measured = []
        for rule in rules:
            seconds, rejected = timed(rule.rejects(F.col("text"), F.col("words")))
            measured.append((rejected / max(seconds - idle, LEAST_SECONDS), rule))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(measured, key=lambda m: -m[0])]


def passes(text: Column, words: Column, rules: Sequence[Rule]) -> Column:
    """Whether no rule rejects a document; a rule runs only if all before it let it pass."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects(text, words), F.lit(True)), F.lit(False)).otherwise(verdict)
    return verdict


def accepted(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.

    Null, empty and blank texts have too few words. Repeated rows are judged alike; an
    empty table stays empty.
    """
    ordered = order_by_yield(docs, rules, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.where(let(words_of(text), lambda words: passes(text, words, ordered)))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures behind the base rules, and the verdicts, per document.

    Returns the id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (a base rule rejects it) and
    ``kept`` (no rule does). One row per input row; null and empty texts measure zero
    and fail; a null id is passed through; other columns are ignored.
    """
    others = order_by_yield(docs, [r for r in RULES if r not in BASE_RULES], text_col)
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    text, words = F.col("_text"), F.col("_words")
    measured = source.withColumn("_words", words_of(text)).select(
        id_col, "_text", "_words",
        F.size(words).cast("long").alias("n_words"),
        word_chars(words).cast("long").alias("word_chars"),
        symbol_count(text).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(text, words, others))
    return measured.withColumn("base_failed", failed).withColumn("kept", kept).drop("_text", "_words")
