"""Hand-made cases for the star: time parts, the fact's ids, fan-out and daily appends."""

from __future__ import annotations

import datetime as dt


from tests.helpers import duck_rows, rows
from tidewater.functions import epoch_ms_to_timestamp, rounded_ratio, weekday_name, weekday_number
from tidewater.functions.time import calendar_parts
from tidewater.plans import analytics, daily_append, jobs, warehouse, warehouse_sql
from tidewater.schemas import SONGPLAY_TUPLE

EVENT_DDL = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId bigint, song string, status int, ts bigint, userAgent string, userId bigint, "
    "log_file string, line_no int"
)
SONG_DDL = (
    "song_id string, num_songs int, title string, artist_id string, artist_name string, "
    "artist_location string, artist_latitude double, artist_longitude double, duration double, "
    "year int, song_file string"
)


def _ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


# Rows built by the helpers below are made up for the tests (names, agents, songs).
def _event(user, level, song, artist, ts, session=1, item=0, page="NextSong", first="Ann", day="2021-03-01", line=1):
    return (artist, "Logged In", first, "F", item, "Lee", 200.0, level, "Town", "PUT", page, 1.0,
            session, song, 200, ts, "agent", user, f"log_data/2021/03/{day}-events.json", line)


def _song(song_id, title, artist_id, artist, location="City", dup=0):
    return (song_id, 1, title, artist_id, artist, location, None, None, 100.0 + dup, 0, f"song_data/{song_id}.json")


def test_time_parts_on_edge_days(spark):
    # A Sunday, the ISO week that starts in the old year, and a time ending in 999 ms.
    ms = [_ms("2021-03-07 10:00:00"), _ms("2024-12-30 00:00:00"), _ms("2020-12-30 23:59:59") + 999]
    df = spark.createDataFrame([(m,) for m in ms], "ts bigint").select(epoch_ms_to_timestamp("ts").alias("t"))
    parts = calendar_parts("t")
    got = rows(df.select("t", parts["week"], parts["year"], weekday_number("t"), weekday_name("t")))
    assert got == [
        ("2021-03-07 10:00:00", 9, 2021, 0, "Sunday   "),
        ("2024-12-30 00:00:00", 1, 2024, 1, "Monday   "),
        ("2020-12-30 23:59:59", 53, 2020, 3, "Wednesday"),
    ]


def test_rounded_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (5, 0)], "a long, b long")
    assert [r[0] for r in df.select(rounded_ratio("a", "b")).collect()] == [1.01, 0.33, None]


def test_fact_guards_distinct_and_ids(spark):
    t = _ms("2021-03-01 08:00:00")
    events = spark.createDataFrame(
        [
            _event(1, "free", "Song", "Band", t),
            _event(1, "free", "Song", "Band", t + 500, line=2),  # same second: one tuple
            _event(None, "free", "Song", "Band", t, line=3),  # null user: dropped
            _event(2, "paid", "Song", "Other band", t, line=4),  # title of another artist: no match
            _event(3, "paid", "Song", "band", t, line=5),  # artist in other case: no match
            _event(4, "paid", "Home", None, t, page="Home", line=6),
        ],
        EVENT_DDL,
    )
    songs = spark.createDataFrame(
        [_song("S1", "Song", "A1", "Band"), _song("S1", "Song", "A1", "Band", dup=1), _song(None, "Song", "A9", "Band")],
        SONG_DDL,
    )
    fact = warehouse.fact_songplays(events, songs)
    got = fact.collect()
    assert len(got) == 1 and got[0]["songplay_id"] == 0 and got[0]["user_id"] == 1
    matches = warehouse.songplay_matches(events, songs, guards=False)
    assert matches.count() == 9  # three plays (null user too) x (two S1 rows + one null-id row)


def test_fact_ids_are_a_permutation_and_rows_match_sql(spark, sf):
    fact = jobs.fact_songplays(spark, sf)
    ids = sorted(r[0] for r in fact.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    _, expected = duck_rows(sf, warehouse_sql.SONGPLAY_TUPLES_SQL)
    assert sorted(rows(fact.select(*SONGPLAY_TUPLE)), key=str) == sorted(expected, key=str)


def _first_day_of_tuples(sf):
    return {
        r[:8]: r[8]
        for r in duck_rows(
            sf,
            """WITH p AS (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time,
                          regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS day
                          FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL)
               SELECT p.start_time, p.userId, p.level, c.song_id, c.artist_id, p.sessionId, p.location,
                      p.userAgent, min(p.day)
               FROM p JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist
               WHERE c.song_id IS NOT NULL AND c.artist_id IS NOT NULL
               GROUP BY ALL""",
        )[1]
    }


def _assert_ids_follow_days(table, sf):
    ids = sorted(r["songplay_id"] for r in table.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    _, expected = duck_rows(sf, warehouse_sql.SONGPLAY_TUPLES_SQL)
    assert sorted(rows(table.select(*SONGPLAY_TUPLE)), key=str) == sorted(expected, key=str)
    day_of = _first_day_of_tuples(sf)
    spans = {}
    for r in rows(table.select("songplay_id", *SONGPLAY_TUPLE)):
        d = day_of[r[1:]]
        lo, hi = spans.get(d, (r[0], r[0]))
        spans[d] = (min(lo, r[0]), max(hi, r[0]))
    ordered = [spans[d] for d in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


def test_daily_append_equals_fact_and_orders_ids_by_day(spark, sf):
    _assert_ids_follow_days(daily_append.songplays_daily_append(spark, sf), sf)


def test_appends_read_only_the_part_of_the_fact_that_may_repeat(spark, monkeypatch):
    first, second, third = "2021-03-01", "2021-03-02", "2021-03-03"
    at = lambda text: _ms(f"2021-03-0{text}")
    events = [
        _event(1, None, "Song", "Band", at("1 08:00:00"), day=first),
        _event(1, None, "Song", "Band", at("1 08:00:00"), day=first, line=2),  # twice in one file
        _event(2, "free", "Song", "Band", at("1 09:00:00"), day=second),  # late, but new
        _event(3, "free", "Song", "Band", at("2 09:00:00"), day=second),
        _event(1, None, "Song", "Band", at("1 08:00:00"), day=third),  # again in a later file
        _event(4, "free", "Song", "Band", at("3 09:00:00"), day=third),
        (*_event(5, "free", "Song", "Band", at("3 10:00:00"))[:-2], None, 1),  # from no file: in no batch
    ]
    compared, append = [], daily_append.append_rows
    monkeypatch.setattr(daily_append, "append_rows", lambda *a: compared.append(a[3]) or append(*a))
    table = daily_append.songplays_by_day(
        spark, spark.createDataFrame(events, EVENT_DDL), spark.createDataFrame([_song("S1", "Song", "A1", "Band")] * 2, SONG_DDL),
        database="appended",
    )
    got = {r["songplay_id"]: r["user_id"] for r in table.collect()}
    assert got[0] == 1 and {got[1], got[2]} == {2, 3} and got[3] == 4 and len(got) == 4
    again = dt.datetime(2021, 3, 1, 8)
    assert compared[-3:] == [(None, None), (None, None), (again, again)]


def test_backfill_matches_daily_appends(spark, sf):
    from tidewater.sources.tables import read_parquet_table

    events = read_parquet_table(spark, sf, "listen_events")
    songs = read_parquet_table(spark, sf, "song_catalog")
    _assert_ids_follow_days(daily_append.songplays_backfill(events, songs), sf)


def test_dimension_fan_out_counts_under_both_levels(spark):
    plays = spark.createDataFrame(
        [(dt.datetime(2021, 3, 2, 9), 7, "free", "S1", "A1", 1, "x", "y")] * 3,
        "start_time timestamp_ntz, user_id bigint, level string, song_id string, artist_id string, "
        "session_id bigint, location string, user_agent string",
    )
    users = spark.createDataFrame(
        [(7, "Ann", "Lee", "F", "free"), (7, "Ann", "Lee", "F", "paid"), (8, "Bo", "Li", "M", "free")],
        "user_id bigint, first_name string, last_name string, gender string, level string",
    )
    by_level = dict(rows(analytics.plays_by_user_level(plays, users)))
    assert by_level == {"free": 3, "paid": 3}
    active = rows(analytics.most_active_users(plays, users))
    assert active == [("Ann", "Lee", "free", 3), ("Ann", "Lee", "paid", 3)]


def test_top_k_breaks_ties_by_title(spark):
    plays = spark.createDataFrame([("S1",), ("S2",), ("S3",)], "song_id string")
    songs = spark.createDataFrame([("S1", "b"), ("S2", "a"), ("S3", "c")], "song_id string, title string")
    assert rows(analytics.top_songs(plays, songs, k=2)) == [("a", 1), ("b", 1)]


def test_ordered_surrogate_keys_follow_the_order(spark):
    from tidewater.operators.ids import with_surrogate_key

    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5000 AS k").repartition(7)
    got = with_surrogate_key(df, "sid", start=10, order=["k"]).collect()
    assert sorted((r["sid"], r["k"]) for r in got) == [(10 + i, i) for i in range(5000)]


def test_dimensions_keep_whole_row_variants_and_drop_null_ids(spark):
    t = _ms("2021-03-03 12:00:00")
    events = spark.createDataFrame(
        [
            _event(5, "free", "A", "X", t),
            _event(5, "paid", "A", "X", t + 1000, line=2),
            _event(None, "free", None, None, t, page="Home", line=3),
            _event(6, "free", None, None, t, page="Home", line=4),
        ],
        EVENT_DDL,
    )
    users = sorted(rows(warehouse.dim_users(events)))
    assert users == [(5, "Ann", "Lee", "F", "free"), (5, "Ann", "Lee", "F", "paid"), (6, "Ann", "Lee", "F", "free")]
    assert sorted(rows(warehouse.dim_users(events, plays_only=True))) == users[:2]
    songs = spark.createDataFrame(
        [_song("S1", "T", "A1", "X", location=""), _song("S1", "T", "A1", "X", location="", dup=1),
         _song(None, "T", "A2", "Y", location=None)],
        SONG_DDL,
    )
    assert len(rows(warehouse.dim_songs(songs))) == 2  # two durations, null id dropped
    assert sorted(rows(warehouse.dim_artists(songs)), key=str) == sorted(
        [("A1", "X", "", None, None), ("A2", "Y", None, None, None)], key=str
    )


def test_consolidate_keeps_blank_artists_and_drops_empty_ones(spark):
    t = _ms("2021-03-03 12:00:00")
    events = spark.createDataFrame(
        [_event(1, "free", "s", " ", t), _event(1, "free", "s", "", t, line=2), _event(1, "free", None, None, t, line=3)],
        EVENT_DDL,
    )
    from tidewater.plans import serving

    assert [r["artist"] for r in serving.consolidate_events(events).collect()] == [" "]


def test_surrogate_keys_on_empty_input(spark):
    from tidewater.operators.ids import with_surrogate_key_counted

    empty = spark.createDataFrame([], "k long")
    ids, n = with_surrogate_key_counted(empty, "sid", start=7)
    assert n == 0 and ids.count() == 0 and ids.columns == ["sid", "k"]
