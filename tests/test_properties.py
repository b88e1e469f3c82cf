"""Properties over generated inputs: idempotent upserts, semi-joins equal join plus distinct, consent."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tidewater.operators.keys import upsert_by_key
from tidewater.plans import lake
from tidewater.schemas import ACCELEROMETER_DDL, CUSTOMER_DDL

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keyed_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),
        st.sampled_from(["a", "b", "c", None]),
        st.sampled_from(["f1", "f2", "f3"]),
        st.integers(1, 5),
    ),
    max_size=25,
)

# Made-up emails and readings for the tests; a few differ only in case or blanks.
emails = st.sampled_from(["p@x.test", "P@x.test", "p@x.test ", "q@x.test", None])
customers = st.lists(
    st.tuples(emails, st.sampled_from(["S1", "S2"]), st.one_of(st.none(), st.integers(0, 3))), max_size=8
)
readings = st.lists(
    st.tuples(emails, st.integers(0, 3), st.sampled_from([0.0, 1.5])), max_size=12
)


@SETTINGS
@given(current=keyed_rows, batch=keyed_rows)
def test_replaying_an_upsert_changes_nothing(spark, current, batch):
    ddl = "k int, v string, log_file string, line_no int"
    cur = upsert_by_key(None, spark.createDataFrame(current, ddl), ["k"], ["log_file", "line_no"], batch_wins=False)
    b = spark.createDataFrame(batch, ddl)
    once = upsert_by_key(cur, b, ["k"], ["log_file", "line_no"], batch_wins=False)
    twice = upsert_by_key(once, b, ["k"], ["log_file", "line_no"], batch_wins=False)
    assert sorted(rows(once), key=str) == sorted(rows(twice), key=str)
    keys = [r[0] for r in rows(once)]
    assert None not in keys and len(keys) == len(set(keys))
    expected = {}
    for k, v, f, n in current + batch:
        if k is not None and (k not in expected or (f, n) >= expected[k][:2]):
            if k in expected and (f, n) == expected[k][:2]:
                v = max(v, expected[k][2], key=lambda x: (x is not None, x))
            expected[k] = (f, n, v)
    assert dict((r[0], r[1]) for r in rows(once.select("k", "v"))) == {k: e[2] for k, e in expected.items()}


@SETTINGS
@given(people=customers, reads=readings)
def test_trusted_readings_equal_join_plus_distinct_and_respect_consent(spark, people, reads):
    cust = spark.createDataFrame(
        [(f"n{i}", e, "555", "1990-01-01", s, 1, 1, c, None, None) for i, (e, s, c) in enumerate(people)], CUSTOMER_DDL
    )
    acc = spark.createDataFrame([(u, t, x, 0.0, 9.8) for u, t, x in reads], ACCELEROMETER_DDL)
    trusted = lake.customer_trusted(cust)
    got = Counter(rows(lake.accelerometer_trusted(acc, trusted)))
    consenting = {e for e, _, c in people if c is not None and e is not None}
    expected = Counter(set((u, t, x, 0.0, 9.8) for u, t, x in reads if u in consenting))
    assert got == expected
    curated = Counter(rows(lake.customers_curated(trusted, acc)))
    users = {u for u, _, _ in reads if u is not None}
    assert curated == Counter(set(r for r in rows(trusted) if r[1] in users))
