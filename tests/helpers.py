"""Comparison helpers: Spark results against DuckDB statements or Python brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUTS = (
    "listen_events", "song_catalog", "customer_landing", "accelerometer_landing",
    "step_trainer_landing", "landing_files",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(sf_dir).execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


def rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_bag(df, expected_cols: list[str], expected_rows: list[tuple]) -> None:
    assert df.columns == list(expected_cols)
    got = Counter(rows(df))
    want = Counter(tuple(norm(x) for x in r) for r in expected_rows)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}")


def assert_matches_sql(df, sf_dir: str, sql: str) -> None:
    cols, expected = duck_rows(sf_dir, sql)
    assert_same_bag(df, cols, expected)
