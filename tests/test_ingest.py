"""Landing-file loads checked against plain-Python statements, plus hand-made edge cases."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_same_bag, rows
from tidewater.plans import builds, ingest_jobs
from tidewater.schemas import CUSTOMER_SCHEMA
from tidewater.sources.csv_lines import parse_csv_lines, read_csv_dir
from tidewater.sinks.csv import write_quoted_csv


@pytest.fixture(scope="module")
def lines(sf):
    return brute.landing_lines(sf)


def _lines_df(spark, data):
    return spark.createDataFrame(data, "path string, line_no int, body string")


def test_event_csv_read_matches_python_csv(spark, sf, lines):
    assert_same_bag(ingest_jobs.event_csv_read(spark, sf), list(brute.EVENT_CSV_COLUMNS), brute.csv_rows(lines))


def test_consolidated_csv_round_trip(spark, sf, lines):
    expected = [
        tuple(r[brute.EVENT_CSV_COLUMNS.index(c)] for c in (
            "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
            "location", "sessionId", "song", "userId"))
        for r in brute.csv_rows(lines)
        if r[0] not in (None, "")
    ]
    df = ingest_jobs.consolidated_events_csv(spark, sf)
    assert len(df.columns) == 11
    assert_same_bag(df, df.columns, expected)


def test_quoted_csv_keeps_quotes_commas_and_blanks(spark, tmp_path):
    # Made-up rows for the test: a quoted comma, a doubled quote, garbled text and blanks.
    data = [('Béla, "the" Fleck', "  padded  ", "MÃ¼ller", None)]
    df = spark.createDataFrame(data, "a string, b string, c string, d string")
    out = str(tmp_path / "quoted")
    write_quoted_csv(df, out)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "quoted").glob("part-*.csv")))
    assert text.splitlines()[0] == '"a","b","c","d"'
    assert '"Béla, ""the"" Fleck"' in text and '"  padded  "' in text
    back = read_csv_dir(spark, out, ["a", "b", "c", "d"])
    assert rows(back) == [('Béla, "the" Fleck', "  padded  ", "MÃ¼ller", None)]


def test_csv_lines_skip_header_and_empty_lines(spark):
    # Made-up CSV lines for the test; the time is in scientific notation as spreadsheets write it.
    data = [
        ("event_data/a.csv", 1, "artist,auth"),
        ("event_data/a.csv", 2, '"A, B",Logged In'),
        ("event_data/a.csv", 3, ""),
        ("event_data/a.csv", 4, ',1.61456E+12'),
    ]
    got = rows(parse_csv_lines(_lines_df(spark, data), ["artist", "auth"]))
    assert sorted(got, key=str) == sorted([("A, B", "Logged In"), (None, "1.61456E+12")], key=str)


def test_staging_events_match_python_json(spark, sf, lines):
    accepted, _ = brute.json_records(lines, "log_data/", brute.EVENT_COLUMNS, brute.EVENT_TYPES)
    assert_same_bag(ingest_jobs.staging_events_load(spark, sf), list(brute.EVENT_COLUMNS), accepted)


def test_staging_songs_match_python_json(spark, sf, lines):
    accepted, _ = brute.json_records(lines, "song_data/", brute.SONG_COLUMNS, brute.SONG_TYPES)
    assert_same_bag(ingest_jobs.staging_songs_load(spark, sf), list(brute.SONG_COLUMNS), accepted)


def test_error_report_matches_python_json(spark, sf, lines):
    _, rejects = brute.json_records(lines, "log_data/", brute.EVENT_COLUMNS, brute.EVENT_TYPES)
    report = ingest_jobs.load_error_report(spark, sf)
    assert_same_bag(report, ["path", "line_no", "column_name", "reason", "raw"], rejects)
    got = rows(report)
    assert got == sorted(got, key=lambda r: (r[0], r[1]), reverse=True)


def test_manifest_loads_listed_files_once(spark, sf, lines):
    manifest = next(b for p, _, b in lines if p == "manifests/log_manifest-00.json")
    listed = {e["url"].removeprefix("landing://") for e in json.loads(manifest)["entries"]}
    chosen = [ln for ln in lines if ln[0] in listed]
    accepted, _ = brute.json_records(chosen, "log_data/", brute.EVENT_COLUMNS, brute.EVENT_TYPES)
    assert_same_bag(ingest_jobs.manifest_load(spark, sf), list(brute.EVENT_COLUMNS), accepted)


def test_prefix_report_matches_python(spark, sf, lines):
    accepted, rejects = brute.json_records(lines, "log_data/", brute.EVENT_COLUMNS, brute.EVENT_TYPES)
    files, acc, rej = defaultdict(set), Counter(), Counter()
    for path, _, _ in lines:
        if path.startswith("log_data/"):
            files[path.rsplit("/", 1)[0] + "/"].add(path)
    for path, _, _, _, _ in rejects:
        rej[path.rsplit("/", 1)[0] + "/"] += 1
    for path, _, body in lines:
        if path.startswith("log_data/") and body.strip():
            acc[path.rsplit("/", 1)[0] + "/"] += 1
    expected = [
        (p, len(f), acc[p] - rej[p], rej[p], "loaded" if rej[p] <= 10_000 else "failed") for p, f in files.items()
    ]
    assert_same_bag(
        ingest_jobs.prefix_load_report(spark, sf), ["prefix", "files", "accepted", "rejected", "status"], expected
    )


def test_landing_tables_match_keys_in_any_case(spark, sf, lines):
    expected = []
    for path, _, body in lines:
        if path.startswith("customer/landing/"):
            obj = {k.lower(): v for k, v in json.loads(body).items()}
            expected.append(tuple(obj.get(c) for c in CUSTOMER_SCHEMA.fieldNames()))
    df = ingest_jobs.landing_customers_read(spark, sf)
    assert_same_bag(df, CUSTOMER_SCHEMA.fieldNames(), expected)
    assert spark.table("landing.customer").count() == len(expected)


def test_key_inventory_matches_python(spark, sf, lines):
    found = defaultdict(lambda: [0, set()])
    for path, _, body in lines:
        if not path.startswith(("customer/", "accelerometer/", "step_trainer/")):
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        raw = {k: json.dumps(v) for k, v in obj.items()}
        folder = "/".join(path.split("/")[:2])
        for k, v in obj.items():
            found[(folder, k)][0] += 1
            found[(folder, k)][1].add(brute.kind_of(v, raw[k]))
    expected = [(f, k, n, tuple(sorted(kinds))) for (f, k), (n, kinds) in found.items()]
    assert_same_bag(
        ingest_jobs.landing_key_inventory(spark, sf), ["folder", "json_key", "records", "kinds"], expected
    )


def test_source_inventory_matches_python(spark, sf, lines):
    acc = {}
    for path, line_no, body in lines:
        dirs = path.split("/")[:-1]
        prefix = "/".join(dirs[:2])
        a = acc.setdefault(prefix, [set(), 0, 0, None])
        a[0].add(path)
        a[2] += len(body.encode("utf-8")) + 1
        if body != "":
            a[1] += 1
            if a[3] is None or (path, line_no) < a[3][:2]:
                a[3] = (path, line_no, body)
    expected = [(p, len(a[0]), a[1], a[2], a[3][2] if a[3] else None) for p, a in acc.items()]
    assert_same_bag(
        ingest_jobs.source_inventory(spark, sf), ["prefix", "files", "records", "bytes", "sample"], expected
    )


def test_serving_build_counts_and_replay(spark, sf, lines):
    report = {r["table_name"]: r["row_count"] for r in builds.serving_tables_build(spark, sf).collect()}
    rows_csv = [r for r in brute.csv_rows(lines) if r[0] not in (None, "")]
    assert report["consolidated_events"] == len(rows_csv)
    again = {r["table_name"]: r["row_count"] for r in builds.serving_tables_build(spark, sf).collect()}
    assert again == report


def test_warehouse_build_counts(spark, sf, lines):
    events, _ = brute.json_records(lines, "log_data/", brute.EVENT_COLUMNS, brute.EVENT_TYPES)
    songs, _ = brute.json_records(lines, "song_data/", brute.SONG_COLUMNS, brute.SONG_TYPES)
    report = {r["table_name"]: (r["row_count"], r["null_keys"]) for r in builds.warehouse_star_build(spark, sf).collect()}
    assert report["staging_events"][0] == len(events)
    assert report["staging_songs"][0] == len(songs)
    assert report["songs"][0] == len({(s[6], s[7], s[1], s[9], s[8]) for s in songs if s[6] is not None})
    assert all(report[t][1] == 0 for t in ("songplays", "users", "songs", "artists", "time"))
    again = {r["table_name"]: (r["row_count"], r["null_keys"]) for r in builds.warehouse_star_build(spark, sf).collect()}
    assert again == report


def test_catalog_columns_lists_the_seven_tables(spark, sf):
    cols = builds.catalog_columns(spark, sf)
    tables = {r["table_name"] for r in cols.collect()}
    assert tables == set(builds.WAREHOUSE_TABLES)
    fact = [(r["position"], r["column_name"], r["data_type"]) for r in cols.where(F.col("table_name") == "songplays").collect()]
    assert fact[:2] == [(1, "songplay_id", "bigint"), (2, "start_time", "timestamp_ntz")]


def test_read_landing_lines_numbers_lines_per_file(spark, tmp_path):
    # Made-up landing files for the test, one of them split into several blocks.
    (tmp_path / "log_data").mkdir()
    big = [f'{{"n": {i}}}' for i in range(1, 3001)]
    (tmp_path / "log_data" / "a.json").write_text("\n".join(big) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("h1,h2\n1,2\n\n3,4\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        from tidewater.sources.lines import read_landing_lines

        got = rows(read_landing_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("log_data/a.json", i, b) for i, b in enumerate(big, start=1)]
    expected += [("b.csv", 1, "h1,h2"), ("b.csv", 2, "1,2"), ("b.csv", 3, ""), ("b.csv", 4, "3,4")]
    assert sorted(got) == sorted(expected)
