"""Distinct users per sliding window equal a count by hand, with users active
across the edges of blocks and before 1970."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import windows as win


@pytest.mark.parametrize("size, slide", [(10, 2), (2, 2), (64, 2)])
def test_sliding_visitors_match_a_count_by_hand(spark, size, slide):
    draw = random.Random(5)
    clicks = [(draw.choice("abcde"), draw.randint(-200, 200)) for _ in range(60)] + [("a", 63), ("a", 64), ("a", 64)]
    df = spark.createDataFrame(clicks, "user string, s long").withColumn("ts", F.timestamp_seconds("s"))
    users: dict[int, set] = {}
    for user, s in clicks:
        for k in range(size // slide):
            users.setdefault(s - s % slide - k * slide, set()).add(user)
    found = win.sliding_visitors(df, "ts", size * 10**6, slide * 10**6, "user").select(
        F.unix_seconds("window_start"), "uv").collect()
    assert sorted(map(tuple, found)) == sorted((start, len(who)) for start, who in users.items())
