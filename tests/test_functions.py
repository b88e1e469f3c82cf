"""Scalar functions: JSON paths, prefixes, heads, coercion and epoch conversions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import rows
from tidewater.functions import coerce, epoch_ms_to_date, epoch_ms_to_timestamp, has_prefix, head, json_path


def test_json_path_prefix_and_head(spark):
    df = spark.createDataFrame([('{"a": 7, "b": "x"}', "log_data/2021/03/f.json")], "body string, path string")
    v = F.try_parse_json("body")
    got = rows(df.select(json_path(v, "a", "int"), json_path(v, "b"), json_path(v, "c"),
                         has_prefix("path", "log_data/"), head("path", 8)))
    assert got == [(7, "x", None, True, "log_data")]


def test_coerce_tells_empty_from_bad(spark):
    df = spark.createDataFrame([("",), ("12",), ("1.61456E+12",), ("1.5",), ("abc",), (None,)], "t string")
    assert [r[0] for r in df.select(coerce("t", "bigint")).collect()] == [None, 12, 1614560000000, None, None, None]
    assert [r[0] for r in df.select(coerce("t", "double")).collect()] == [None, 12.0, 1.61456e12, 1.5, None, None]


def test_epoch_ms_floors_to_seconds_and_utc_days(spark):
    df = spark.createDataFrame([(1614643697245,), (-1,), (0,)], "ms long")
    got = rows(df.select(epoch_ms_to_timestamp("ms"), epoch_ms_to_date("ms")))
    assert got == [("2021-03-02 00:08:17", "2021-03-02"), ("1969-12-31 23:59:59", "1969-12-31"),
                   ("1970-01-01 00:00:00", "1970-01-01")]
