"""Leader updates equal a brute-force walk in arrival order, with exact
repeated rows (same arrival time and id) and ties in counts."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.plans import rolling
from eventide.sources.tables import SCHEMAS
from tables import ms


def _brute(rows: list[tuple[int, str, int]]) -> list:
    counts: dict[str, int] = {}
    top = 0
    out = []
    for pos, (eid, user, _) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])), start=1):
        counts[user] = counts.get(user, 0) + 1
        if counts[user] >= top:
            out.append((pos, eid, user, counts[user]))
        top = max(top, counts[user])
    return sorted(out)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", "b"]),
                               st.integers(0, 5000)), min_size=1, max_size=40),
       copies=st.lists(st.integers(0, 39), max_size=6))
def test_leader_updates_match_brute_force(spark, base, copies):
    rows = [(i + 1, u, t) for i, (u, t) in enumerate(base)]
    rows += [rows[c] for c in copies if c < len(rows)]
    folder = tempfile.mkdtemp(prefix="eventide-leader-prop-")
    data = [(eid, u, "./x", ms(t), ms(t)) for eid, u, t in rows]
    spark.createDataFrame(data, SCHEMAS["page_events"]).coalesce(1).write.parquet(
        os.path.join(folder, "page_events.parquet"))
    got = sorted(tuple(r) for r in rolling.most_active_user_updates(spark, folder).select(
        "pos", "event_id", "user_id", "cnt").collect())
    assert got == _brute(rows)
