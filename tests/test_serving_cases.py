"""Hand-made cases for the serving tables: last write wins, replays, lookups."""

from __future__ import annotations

from tests.helpers import rows
from tidewater.operators.keys import upsert_by_key
from tidewater.plans import serving

ROW_DDL = (
    "artist string, firstName string, gender string, itemInSession int, lastName string, length double, "
    "level string, location string, sessionId bigint, song string, userId bigint, log_file string, line_no int"
)


def _row(session, item, artist, song, user=1, first="Ann", day="01", line=1):
    return (artist, first, "F", item, "Lee", 200.5, "free", "Town", session, song, user, f"log/2021-03-{day}.json", line)


def test_later_row_wins_and_replay_changes_nothing(spark):
    # Made-up log rows for the test: one key written twice with different values.
    rows_df = spark.createDataFrame(
        [_row(10, 0, "Old", "x", line=1), _row(10, 0, "New", "y", day="02", line=1), _row(10, 1, "Other", "z", line=2),
         _row(None, 2, "NoKey", "w", line=3)],
        ROW_DDL,
    )
    table = serving.session_item_history(rows_df)
    assert sorted(rows(table)) == [(10, 0, "New", "y", 200.5), (10, 1, "Other", "z", 200.5)]
    replayed = serving.session_item_history(rows_df, current=table)
    assert sorted(rows(replayed)) == sorted(rows(table))


def test_batch_outranks_current_unless_order_decides(spark):
    current = spark.createDataFrame([(1, "kept", "f2", 9)], "k long, v string, log_file string, line_no int")
    batch = spark.createDataFrame([(1, "older", "f1", 1)], "k long, v string, log_file string, line_no int")
    merged = upsert_by_key(current.select("k", "v"), batch, ["k"], ["log_file", "line_no"])
    assert rows(merged) == [(1, "f1", 1, "older")]
    kept = upsert_by_key(current, batch, ["k"], ["log_file", "line_no"], batch_wins=False)
    assert rows(kept.select("k", "v")) == [(1, "kept")]


def test_lookups(spark):
    # Made-up session for the test: item 0 is not a play; another user's row interleaves.
    rows_df = spark.createDataFrame(
        [_row(7, 1, "A", "s1", line=1), _row(7, 2, "B", "s2", line=2), _row(8, 0, "C", "s1", user=2, first="Bo", line=3),
         _row(7, 3, "D", "s3", line=4), _row(9, 0, "E", "s1", user=3, first="Ann", line=5)],
        ROW_DDL,
    )
    items = serving.session_item_history(rows_df)
    assert rows(serving.lookup_session_item(items, 7, 2)) == [("B", "s2", 200.5)]
    assert rows(serving.lookup_session_item(items, 7, 0)) == []
    users = serving.user_session_history(rows_df)
    assert [r[0] for r in rows(serving.lookup_user_session(users, 1, 7))] == [1, 2, 3]
    listeners = serving.song_listeners(rows_df)
    assert rows(serving.lookup_song_listeners(listeners, "s1")) == [(1, "Ann", "Lee"), (2, "Bo", "Lee"), (3, "Ann", "Lee")]
