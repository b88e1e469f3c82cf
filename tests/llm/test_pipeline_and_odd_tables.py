"""The corpus pipeline and operators on tables with null ids and clashing column names.

All texts, credentials and rules are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import lines, quality_rules, secrets, shards

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id int, _hash int, _depth int, _prefix int, _keep int, row_number int"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(99, 20)
    texts = [(i, prose(i)) for i in range(6)]
    texts += [(None, prose(0)), (None, prose(50)), (None, prose(50)), (7, prose(7)), (7, prose(7))]  # copies
    texts += [(None, f"{prose(60)} {item} {prose(61)}"), (8, f"{item} {prose(62)}"), (9, None), (None, "")]
    rows = [(i, t, "en", "s", len(t or ""), 1, 2, 3, 4, 5, 6) for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_one_of_each_group_and_all_columns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert docs.where("_id = 1 and _hash = 2 and _depth = 3 and _prefix = 4 and _keep = 5 and row_number = 6").count() == docs.count()
    # Copies lose their only line to the first of them, and one of the emptied documents stays.
    expected = sorted([*(prose(i) for i in range(6)), prose(50), prose(7), ""])
    assert sorted(r["text"] for r in docs.collect()) == expected


def test_stages_on_an_empty_table(spark, root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{root}/documents.parquet").limit(0), root).collect() == []


def test_pipeline_returns_restorable_tokens(spark, root):
    rows = corpus_pipeline.run(spark, root).collect()
    assert len(rows) == 9 and all(r["restored"] and r["n_tokens"] == len(r["token_ids"]) for r in rows)
    assert sum(r["n_tokens"] > 80 for r in rows) == 8


def test_columns_of_any_name_survive(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = lines.apply_keep_bitmaps(docs, lines.keep_bitmaps(docs))
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    placed = shards.assign_shards(docs)
    assert sorted(placed.columns) == sorted([*docs.columns, "shard", "n_bytes", "shard_bytes"])
    assert placed.where("_hash = 2 and _depth = 3 and _prefix = 4").count() == docs.count()


def test_written_shards_hold_all_rows_within_the_limit(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 70)) for i in range(400)], "doc_id long, text string")
    stored = shards.write_shards(docs, str(tmp_path / "shards"), max_bytes=9_000)
    assert sorted(map(tuple, stored.select("doc_id", "text").collect())) == sorted(map(tuple, docs.collect()))
    stored = stored.withColumn("file", F.input_file_name())
    sizes = stored.groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.count_distinct("file").alias("files")).collect()
    assert len(sizes) > 10 and all(r["n"] <= 9_000 and r["files"] == 1 for r in sizes)


def plain_known_spans(text):
    """Credentials of known shapes, each found by itself."""
    key = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(key, text, re.I | re.A) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda f: (f[1], ["assign", "access", "hex"].index(f[0])))


def test_known_secrets_equal_separate_searches(spark):
    rng = random.Random(5)
    parts = ["token", "API_key", "apikey", "=", ": ", '"', "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef" * 2, "x", " ", "é", "-", "secret='"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(300)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        known = [tuple(s) for s in r["spans"] if s["kind"] != "random"]
        assert known == plain_known_spans(texts[r["doc_id"]])


def test_many_secrets_in_one_text_take_little_time(spark):
    text = " ".join(f"token=abcdefgh{i:06d} qX7zR2vK9mB4tW8pL3nC6yD{i}" for i in range(4000))
    encoding = secrets._encoding(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    secrets.spans_in("x", encoding, 2.0)
    began = time.process_time()
    assert len(secrets.spans_in(text, encoding, 2.0)) == 8000
    assert time.process_time() - began < 2


def test_rules_run_in_order_of_rejections_per_second(spark):
    """A slow rule comes after a fast one that rejects as much, and a fast one that rejects little in between."""
    work = lambda n: F.aggregate(F.sequence(F.lit(1), F.lit(n)), F.lit(0).cast("long"), lambda a, x: F.xxhash64(a, x)) != 0
    rule = lambda name, n, share: quality_rules.Rule(name, lambda text, words: work(n + F.length(text) * 0) & (F.length(text) % 100 < share))
    rules = [rule("slow", 20_000, 90), rule("fast, rare", 2_000, 30), rule("fast", 2_000, 90)]
    docs = spark.createDataFrame([("x" * i,) for i in range(400)], "text string")
    for _ in range(3):
        assert [r.name for r in quality_rules.order_by_yield(docs, rules)] == ["fast", "fast, rare", "slow"]
