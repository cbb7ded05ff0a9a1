"""Sessions equal a brute-force walk over each user's sorted times, with
gaps of exactly the limit, equal times and chunks far smaller than a
session, so sessions cross chunk boundaries."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.windows import sessions

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
GAP_MS = 2000


def _brute(times_by_user: dict[str, list[int]]) -> list:
    out = []
    for user, times in times_by_user.items():
        t = sorted(times)
        start, last, n = t[0], t[0], 1
        for x in t[1:]:
            if x - last > GAP_MS:
                out.append((user, start, last + GAP_MS, n))
                start, n = x, 0
            last, n = x, n + 1
        out.append((user, start, last + GAP_MS, n))
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a"]),
                               st.integers(0, 40).map(lambda k: k * 500)),
                     min_size=1, max_size=60),
       chunk_ms=st.sampled_from([300, 1000, 7000]))
def test_sessions_match_brute_force(spark, rows, chunk_ms):
    data = [(i, u, EPOCH + dt.timedelta(milliseconds=t)) for i, (u, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, user_id string, ts timestamp")
    out = sessions(df, "user_id", "ts", "event_id", GAP_MS * 1000, chunk_ms * 1000)
    got = sorted((r.user_id, r.s, r.e, r.cnt) for r in out.select(
        "user_id", F.unix_millis("session_start").alias("s"),
        F.unix_millis("session_end").alias("e"), "cnt").collect())
    by_user: dict[str, list[int]] = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    assert got == _brute(by_user)
