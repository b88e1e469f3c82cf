"""Hard negatives and prefix trees against plain-Python versions, toxicity on planted abuse.

All vectors, chat turns and insults are made up for these tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tidewater.llm import negatives, prefix_tree, toxicity

VECTORS = "vec_id long, embedding array<float>, label int, _id int, rank string, summary string"


def plain_hard_negatives(rows, anchors, k=5):
    usable = [r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in usable)
    ids, labels = (np.array([r[i] for r in usable]) for i in (0, 2))
    values = np.array([[math.floor(256 * x) for x in r[1]] + [0] * (width - len(r[1])) for r in usable])
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = values @ values[a]
        ranked = np.lexsort([ids, -scores])
        for p in [i for i in ranked if i != a and labels[i] == labels[a]][:k]:
            near = [i for i in ranked if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            for rank, n in enumerate(near[:k], 1):
                yield int(ids[a]), int(ids[p]), rank, int(ids[n]), int(scores[p]), int(scores[n])


@pytest.mark.parametrize("width", [1, 6, 33])
def test_hard_negatives(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "WAVE_BYTES", 20_000)  # several waves
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    rows = [(i, (centres[i % 4] + rng.normal(size=width)).tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(40)]  # ties
    rows += [(400, None, 1), (401, [math.nan] * width, 1), (402, [None] * width, 1), (403, rows[1][1], None), (404, [], 1), (405, [1e30] * width, None)]
    anchors = [i for i in range(420) if i % 10 == 0]
    table = spark.createDataFrame([(*r, 1, "x", None) for r in rows], VECTORS).repartition(7)
    found = negatives.hard_negatives(table, spark.createDataFrame([(i,) for i in [*anchors, None]], "vec_id long"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_hard_negatives(rows, anchors))


def test_hard_negatives_of_odd_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(empty, empty).isEmpty()
    repeated = spark.createDataFrame([(1, [1.0], 0, 0, "", "")] * 3 + [(2, [1.0], 0, 0, "", ""), (3, [0.9], 1, 0, "", "")], VECTORS)
    assert [tuple(r)[:4] for r in negatives.hard_negatives(repeated, repeated.where("vec_id = 1")).collect()] == [(1, 2, 1, 3)]


def test_segment_summaries_bound_all_scores():
    rng = np.random.default_rng(1)
    a, b = np.floor(rng.normal(size=(2, 50, 21)) * 99)
    for segments in (1, 4, 16, 64):
        low, high = negatives.score_bounds(negatives.segment_summary(a, segments), negatives.segment_summary(b, segments))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
    assert (high - low < 3).all()  # with a segment per component nothing is left open


TURNS = "conv_id long, turn int, role string, text string, depth int, h1 string, left int"


def plain_tree(turns, ids):
    said = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(rows)] for c, rows in said.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    below = lambda node: [n for n in members if n[: len(node)] == node]
    children = lambda node: sum(len(n) == len(node) + 1 for n in below(node))
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(children(n) == 0 for n in below(node))
        yield min(convs), len(node), parent, len(convs), children(node), leaves, saved, sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("shard_turns", [3, 40, 10**6])
def test_prefix_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "GROWTH", 4)  # several rounds of shards
    rng = random.Random(shard_turns)
    turns = [(c, t, rng.choice(["user", "bot"]), rng.choice(["yes", "né", ""]), 7, "x", 0) for c in range(60) for t in range(rng.randint(1, 7))]
    turns += [(c, t, "user", "hello", 7, "x", 0) for c in range(100, 140) for t in range(12)]  # copies
    turns += [(200, None, None, None, 7, "x", 0), (200, 0, "user", "yes", 7, "x", 0), (200, 0, "user", "yes", 7, "x", 0), (None, 0, "user", "yes", 7, "x", 0)]
    ids = [*{t[0] for t in turns if t[0] is not None}, 300, 301]
    table = spark.createDataFrame(turns, TURNS).repartition(5)
    found = prefix_tree.prefix_tree(table, spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long"), shard_turns=shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_tree(turns, ids), key=str)


def test_prefix_tree_without_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).isEmpty()


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("You are an idiot.", {"aimed insult": 1}),
        ("What an idiot you are!", {"aimed insult": 1}),
        ("An idiot lives in the novel.", {"insult": 1}),
        ("You are not an idiot.", {"denied insult": 1}),
        ("She said idiot twice", {"reported insult": 1}),
        ("I will kill you. Idiot.", {"aimed threat": 1, "insult": 1}),
        ("They kill time", {"aimed threat": 1}),
        ("The frost may kill plants", {}),
        ("He left. Idiot! Not now", {"insult": 1}),
        ("idiot, moron and stupid people", {"insult": 2, "aimed insult": 1}),
        ("videoidiots and overkill", {}),
        ("Idiot\nyou", {"insult": 1}),
        ("", {}),
    ],
)
def test_clauses_say_what_kind_of_abuse_they_hold(text, kinds):
    found = toxicity.Finder([]).kinds(text)
    assert {k: n for k, n in found.items() if k in toxicity.KINDS} == kinds


LABELLED = "doc_id long, text string, _id int, toxic string, found string, _labelled int"


def invented_documents():
    """Prose of invented words; toxic documents hold invented insults that begin with "grobl"."""
    rng = random.Random(3)
    vocab = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(500)]
    for i in range(600):
        words = rng.choices(vocab, k=rng.randint(5, 60))
        if i % 5 == 0:
            words[rng.randrange(len(words))] = "Grobl" + rng.choice(vocab)
        yield i, " ".join(words), 0, None, None, 0


def test_toxicity_learned_from_labels_holds_on_other_documents(spark):
    rows = list(invented_documents())
    docs = spark.createDataFrame(rows, LABELLED).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.toxicity(docs, labels).collect()}
    assert len(scored) == 600 and all(0 <= r["score"] <= 1 for r in scored.values())
    held_out = [scored[i]["predicted"] == int(i % 5 == 0) for i in range(400, 600)]
    assert sum(held_out) >= 196


def test_toxicity_without_labels_and_with_odd_rows(spark):
    texts = ["You are an idiot", "you are an idiot", None, "", "You are no idiot", "so " * 50_000 + "you idiot"]
    docs = spark.createDataFrame([(None if i == 1 else i, t, 0, "x", "y", 0) for i, t in enumerate(texts)], LABELLED)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.toxicity(docs, none)
    assert scored.columns == ["doc_id", "score", "predicted"]
    assert {r["doc_id"]: r["predicted"] for r in scored.collect()} == {0: 1, None: 1, 2: 0, 3: 0, 4: 0, 5: 1}
    assert toxicity.toxicity(docs.limit(0), none).isEmpty()
