"""Reactions, companions, recommendations and withdrawn consent on small tables made for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from tidewater.plans import consent, engagement, recommend

EVENT = "log_file string, line_no long, sessionId long, itemInSession long, page string, song string, artist string"


def test_reactions_go_to_the_last_play_before_them(spark):
    lines = [
        ("a", 1, 1, 0, "Thumbs Up", None, None),  # before any play
        ("a", 2, 1, 1, "NextSong", "first", "x"),
        ("b", 1, 1, 1, "NextSong", "second", None),  # the same item, logged later
        ("b", 1, 1, 1, "NextSong", "second", None),  # delivered twice
        ("a", 3, 1, 1, "Thumbs Down", None, None),  # not after the play
        ("a", 4, 1, 5000, "Thumbs Up", None, None),  # far behind the play
        ("a", 5, 1, 5001, "Add to Playlist", None, None),
        ("a", 6, 1, 5001, "Home", None, None),
        ("a", 7, 2, 9, "Thumbs Up", None, None),  # another session
        ("a", 8, None, 1, "NextSong", "first", "x"),
        ("a", 9, None, 2, "Thumbs Up", None, None),
    ]
    found = engagement.song_feedback(spark.createDataFrame(lines, EVENT)).collect()
    assert {tuple(r) for r in found} == {("first", "x", 2, 0, 0, 0), ("second", None, 1, 1, 0, 1)}
    assert engagement.song_feedback(spark.createDataFrame([], EVENT)).collect() == []


def test_companions_of_long_sessions(spark, monkeypatch):
    monkeypatch.setattr(engagement, "SONG_GROUP", 3)
    rng = random.Random(3)
    plays = [(s, f"s{rng.randint(0, 30)}") for s in range(8) for _ in range(rng.choice([1, 2, 40]))] + [(None, "s1"), (None, "s2")]
    sessions = defaultdict(set)
    for session, song in plays:
        sessions[session].add(song)
    together = Counter((a, b) for s, songs in sessions.items() if s is not None for a in songs for b in songs if a != b)
    want = set()
    for song in {a for a, _ in together}:
        best = sorted((-n, b) for (a, b), n in together.items() if a == song)[:10]
        want |= {(song, i + 1, b, -n) for i, (n, b) in enumerate(best)}
    found = engagement.song_companions(spark.createDataFrame(plays, "session_id long, song_id string")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_recommended_songs_are_new_and_fit(spark):
    """Two circles of listeners who share no songs; each one has missed two songs of its circle."""
    day = dt.datetime(2021, 3, 1)
    plays = []
    for user in range(40):
        circle = user % 2
        songs = [f"c{circle}-{i}" for i in range(12) if i not in (user % 12, (user + 5) % 12)]
        plays += [(user, song, day) for song in songs]
    plays += [(99, "late", dt.datetime(2021, 4, 1)), (0, "late", dt.datetime(2021, 4, 1))]
    table = spark.createDataFrame(plays, "user_id long, song_id string, start_time timestamp_ntz")
    found = recommend.recommend_songs(table, k=2, rank=4).collect()
    heard = {(u, s) for u, s, _ in plays}
    assert Counter(r["user_id"] for r in found) == dict.fromkeys(range(40), 2)
    assert not heard & {(r["user_id"], r["song_id"]) for r in found}
    own = sum(r["song_id"].startswith(f"c{r['user_id'] % 2}-") for r in found)
    assert own >= 0.9 * len(found)  # popularity alone would choose from both circles
    assert recommend.recommend_songs(table, until="2020-01-01 00:00:00").collect() == []


def test_recommendations_hit_as_often_as_the_most_heard_songs(spark, sf):
    from tidewater.plans import jobs

    until = dt.datetime(2021, 3, 25)
    before, after = defaultdict(set), defaultdict(set)
    for user, song, at in jobs._star(spark, sf)[2].select("user_id", "song_id", "start_time").collect():
        (before if at < until else after)[user].add(song)
    listeners = Counter(song for songs in before.values() for song in songs)
    ranked = sorted(listeners, key=lambda s: (-listeners[s], s))
    plain = sum(s in after[u] for u, known in before.items() for s in [s for s in ranked if s not in known][:10])
    found = jobs.song_recommendations(spark, sf).collect()
    assert not any(r["song_id"] in before[r["user_id"]] for r in found)
    assert sum(r["song_id"] in after[r["user_id"]] for r in found) >= 0.9 * plain


def test_withdrawn_people_leave_no_rows_or_files(spark, sf):
    customers = spark.read.parquet(f"{sf}/customer_landing.parquet").where("sharewithresearchasofdate is not null")
    readings = spark.read.parquet(f"{sf}/accelerometer_landing.parquet")
    person = customers.join(readings, F.col("email") == F.col("user"), "left_semi").agg(F.min("email")).first()[0]
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    earlier = set(shared.glob("tidewater/*"))
    report = {r["table_name"]: r for r in consent.consent_withdrawal(spark, sf, [person, person, "nobody"], "withdrawn").collect()}
    assert list(report) == list(consent.ZONES)
    for name, column in [("customer_trusted", "email"), ("accelerometer_trusted", "user"), ("customers_curated", "email")]:
        zone = spark.table(f"withdrawn.{name}")
        assert zone.where(F.col(column) == person).count() == 0
        assert zone.count() == report[name]["rows_after"] < report[name]["rows_before"]
    files = [f for folder in set(shared.glob("tidewater/*")) - earlier for f in folder.rglob("*.json")]
    assert files and not any(person in f.read_text() for f in files)


def test_zones_are_counted_as_they_are_written(spark, sf, monkeypatch):
    """The training table feeds no other zone, so nothing needs to read it; here nothing can."""
    write, last = consent.write_zone, "machine_learning_curated"
    monkeypatch.setattr(consent, "write_zone", lambda df, db, name, *a, **b: [write(df, db, name, *a, **b), None][name == last])
    everyone = [r[0] for r in spark.read.parquet(f"{sf}/customer_landing.parquet").select("email").distinct().collect()]
    report = consent.consent_withdrawal(spark, sf, everyone, "counted").collect()
    assert [r["table_name"] for r in report] == list(consent.ZONES)
    assert all(r["rows_before"] > 0 == r["rows_after"] for r in report if r["table_name"] != "customer_trusted")
    unnamed = spark.read.parquet(f"{sf}/customer_landing.parquet").where("email is null and sharewithresearchasofdate is not null")
    assert report[0]["rows_after"] == unnamed.count() < report[0]["rows_before"]


def test_no_file_of_any_codec_names_withdrawn_people(spark, sf):
    customers = spark.read.parquet(f"{sf}/customer_landing.parquet").where("sharewithresearchasofdate is not null")
    readings = spark.read.parquet(f"{sf}/accelerometer_landing.parquet")
    person = customers.join(readings, F.col("email") == F.col("user"), "left_semi").agg(F.min("email")).first()[0]
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    earlier = set(shared.glob("tidewater/*"))
    consent.consent_withdrawal(spark, sf, [person], "withdrawn_files")
    folders = [str(f) for f in set(shared.glob("tidewater/*")) - earlier if f.suffix != ".db" and f.name != "catalog"]
    assert len(folders) == len(consent.ZONES)
    lines = spark.read.option("recursiveFileLookup", "true").text(folders)
    assert lines.count() and lines.where(F.col("value").contains(person)).isEmpty()
    assert all(f.endswith(".gz") for f in spark.table("withdrawn_files.accelerometer_trusted").inputFiles())


def test_readings_stay_in_place_when_few_people_withdraw(spark, sf):
    source = {"accelerometer_trusted": "accelerometer_landing", "step_trainer_trusted": "step_trainer_landing"}
    zones = {name: spark.read.parquet(f"{sf}/{source.get(name, 'customer_landing')}.parquet") for name in consent.ZONES}
    few = spark.sql("SELECT 'nobody@example.test' AS email")
    plan = consent.without_people(zones, few)["accelerometer_trusted"]._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan


def test_recommendations_read_the_plays_once(spark, tmp_path):
    # Plays made up for the test.
    plays = [(u, f"s{(u + i) % 9}", dt.datetime(2021, 3, 1)) for u in range(12) for i in range(4)]
    spark.createDataFrame(plays, "user_id long, song_id string, start_time timestamp_ntz").write.parquet(f"{tmp_path}/plays")
    found = recommend.recommend_songs(spark.read.parquet(f"{tmp_path}/plays"), k=2, rank=4)
    assert found.count() == 24 and not [f for f in found.inputFiles() if str(tmp_path) in f]


def test_companions_are_counted_by_number_and_tied_by_id(spark):
    # Song ids made up for the test, in code-point order.
    ids = ["B", "a", "é", "￮", "\U0001f3b5"]
    plays = spark.createDataFrame([(1, i) for i in reversed(ids)] + [(2, None)], "session_id long, song_id string").where("song_id is not null")
    found = engagement.song_companions(plays)
    assert [r["companion_id"] for r in found.where("song_id = 'B'").orderBy("companion_rank").collect()] == ids[1:]
    assert "song_no" in found._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_that_pair_songs_follow_the_number_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(engagement, "PAIRS_PER_TASK", 100)
    # Plays made up for the test: a session of 40 songs has 780 pairs; one song has no id, one play no session.
    plays = [(1, f"s{i:02}") for i in range(40)] * 2 + [(1, None), (None, "s00"), (2, "s00")]
    found = engagement.song_companions(spark.createDataFrame(plays, "session_id long, song_id string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(session_id#\d+L, a#\d+, b#\d+, 8\)", plan)) == 2
    assert found.count() == 400 and found.where("song_id is null or companion_id is null or sessions_together <> 1").isEmpty()
    assert engagement.song_companions(spark.createDataFrame([], "session_id long, song_id string")).collect() == []
