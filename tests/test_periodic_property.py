"""Periodic reports equal a brute-force walk of the timer chain, with gaps
of exactly the period, repeated times, several users, and Arrow batches
small enough to cut chunks apart."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.timers import periodic_reports

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
PERIOD_MS = 10_000


def _brute(times_by_user: dict[str, list[int]]) -> list:
    out = []
    for user, times in times_by_user.items():
        t = sorted(times)
        i = 0
        while i < len(t):
            fire = t[i] + PERIOD_MS
            j = sum(1 for x in t if x <= fire)
            out.append((user, fire, j))
            while i < len(t) and t[i] <= fire:
                i += 1
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", "b"]),
                               st.sampled_from([0, 1000, 5000, 10000, 10001, 20000, 25000,
                                                40000, 40000, 50000, 61000, 90000, 99999])),
                     min_size=1, max_size=60))
def test_periodic_reports_match_brute_force(spark, rows):
    data = [(i, u, EPOCH + dt.timedelta(milliseconds=t)) for i, (u, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, user_id string, ts timestamp")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        out = periodic_reports(df, "user_id", "ts", PERIOD_MS * 1000, 7_000_000)
        got = sorted((r.user_id, r.f, r.pv) for r in
                     out.select("user_id", F.unix_millis("fire_ts").alias("f"), "pv").collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    by_user: dict[str, list[int]] = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    assert got == sorted(_brute(by_user))


def test_user_without_a_pause_is_split_by_time(spark):
    """A click a second for a day, where chains from different starts never meet,
    beside a user with several clicks at the same times."""
    busy = [1000 * i for i in range(86_400)]
    twice = [t for t in range(0, 7_200_000, 3500) for _ in range(2)]
    rows = [("busy", t) for t in busy] + [("twice", t) for t in twice] + [(None, 5)]
    df = spark.createDataFrame(rows, "user_id string, ms long").select("user_id", F.timestamp_millis("ms").alias("ts"))
    out = periodic_reports(df, "user_id", "ts", PERIOD_MS * 1000, 3_600_000_000)
    got = sorted(map(tuple, out.select("user_id", F.unix_millis("fire_ts"), "pv").collect()))
    expected = []
    for user, times in (("busy", busy), ("twice", twice)):
        fire = None
        for i, t in enumerate(times):
            if fire is None or t > fire:
                expected += [(user, fire, i)] if fire is not None else []
                fire = t + PERIOD_MS
        expected.append((user, fire, len(times)))
    assert got == sorted(expected)
