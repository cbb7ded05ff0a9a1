"""Where user code plugs in, with one worked example each.

Built-in column expressions come first everywhere in this package; these
are the Spark extension points for logic they cannot express, all
vectorised through Arrow:

- a scalar function over whole columns (``pandas_udf``);
- a table function giving zero or more rows per row (``explode``, shown in
  ``operators.transforms.fields_to_rows``), or one in Python that reads a
  partitioned table in order and may give rows at any point (``udtf``);
- per-task set-up and tear-down (``mapInPandas``, shown in
  ``operators.transforms.url_lengths_in_tasks``);
- an aggregate over a group (grouped-aggregate ``pandas_udf``);
- a function over all rows of a window (``applyInPandas``);
- a function over the rows of two inputs sharing a key and window
  (``cogroup().applyInPandas``);
- keyed state and timers (``applyInPandasWithState``, in
  ``eventide.streaming``).

A function over whole groups holds a group in one task, so it suits groups
bounded by design (one key in one short window), not keys of any size; and
each group costs a Python call, so many small groups are slow. The
built-in forms in ``eventide.plans`` are the ones to run at scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import floor_to, plus


@F.pandas_udf(T.IntegerType())
def code_point_length(text: pd.Series) -> pd.Series:
    """Scalar example: length of a text in code points, null for null."""
    return text.str.len().astype("Int32")


@F.pandas_udf(T.LongType())
def row_count(values: pd.Series) -> int:
    """Aggregate example companion: rows of the group."""
    return len(values)


@F.pandas_udf(T.LongType())
def mean_epoch_ms(ms: pd.Series) -> int:
    """Aggregate example: exact mean of epoch milliseconds, rounded down."""
    values = ms.to_numpy(dtype=np.int64)
    base = int(values.min())
    return base + int((values - base).sum()) // len(values)


def mean_time_per_user_window(clicks: DataFrame, size_us: int) -> DataFrame:
    """Mean event time per user and tumbling window with the aggregate UDF."""
    rows = clicks.where(F.col("user_id").isNotNull()).select(
        "user_id", floor_to(F.col("ts"), size_us).alias("window_start"),
        F.floor(F.unix_micros("ts") / 1000).cast("long").alias("ms"))
    agg = rows.groupBy("user_id", "window_start").agg(
        row_count("ms").alias("cnt"), mean_epoch_ms("ms").alias("_mean"))
    return agg.select("user_id", "window_start",
                      plus(F.col("window_start"), size_us).alias("window_end"), "cnt",
                      F.timestamp_millis("_mean").alias("mean_ts"))


@F.udtf(returnType="user_id string, start_us long, end_us long, cnt long")
class GapSessions:
    """Table-function example: reads a user's clicks in order of time and gives a
    session whenever the next click is too far away, and at the user's end."""

    def __init__(self) -> None:
        self.session = None

    def eval(self, click: Row, gap_us: int) -> Iterator[tuple]:
        if self.session and click["us"] <= self.session[2]:
            user, start, _, count = self.session
            self.session = user, start, click["us"] + gap_us, count + 1
            return
        if self.session:
            yield self.session
        self.session = click["user_id"], click["us"], click["us"] + gap_us, 1

    def terminate(self) -> Iterator[tuple]:
        if self.session:
            yield self.session


def sessions_per_user(clicks: DataFrame, gap_us: int) -> DataFrame:
    """Clicks per user session with the table function."""
    rows = clicks.where(F.col("user_id").isNotNull()).select("user_id", F.unix_micros("ts").alias("us"))
    found = GapSessions(rows.asTable().partitionBy("user_id").orderBy("us"), F.lit(gap_us))
    return found.select("user_id", F.timestamp_micros("start_us").alias("session_start"),
                        F.timestamp_micros("end_us").alias("session_end"), "cnt")


def distinct_users_per_window(clicks: DataFrame, size_us: int) -> DataFrame:
    """Whole-window example: distinct users of each window, computed by a
    function that sees all of the window's (already de-duplicated) users."""
    pairs = (clicks.where(F.col("user_id").isNotNull())
                   .select(floor_to(F.col("ts"), size_us).alias("window_start"), "user_id")
                   .distinct())

    def per_window(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"window_start": pdf["window_start"].iloc[:1],
                             "uv": [pdf["user_id"].nunique()]})

    out = pairs.groupBy("window_start").applyInPandas(per_window,
                                                      "window_start timestamp, uv long")
    return out.select("window_start", plus(F.col("window_start"), size_us)
                      .alias("window_end"), "uv")


def cogroup_lists(clicks: DataFrame, purchases: DataFrame, size_us: int) -> DataFrame:
    """Co-group example: per user and window, sorted click ids and order ids
    side by side, from a function that sees both groups."""
    c = (clicks.where(F.col("user_id").isNotNull())
               .select("user_id", floor_to(F.col("ts"), size_us).alias("window_start"),
                       "ts", "event_id"))
    p = (purchases.where(F.col("user_id").isNotNull())
                  .select("user_id", floor_to(F.col("ts"), size_us).alias("window_start"),
                          "ts", "order_id"))

    def both(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        side = left if len(left) else right
        left = left.sort_values(["ts", "event_id"])
        right = right.sort_values(["ts", "order_id"])
        return pd.DataFrame({
            "user_id": side["user_id"].iloc[:1].tolist(),
            "window_start": side["window_start"].iloc[:1].tolist(),
            "click_ids": [left["event_id"].tolist()],
            "order_ids": [right["order_id"].tolist()],
        })

    out = (c.groupBy("user_id", "window_start")
            .cogroup(p.groupBy("user_id", "window_start"))
            .applyInPandas(both, "user_id string, window_start timestamp, "
                                 "click_ids array<long>, order_ids array<string>"))
    return out.select("user_id", "window_start",
                      plus(F.col("window_start"), size_us).alias("window_end"),
                      "click_ids", "order_ids")
