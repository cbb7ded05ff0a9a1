"""Windowed click aggregates: page views, unique visitors, means, sessions.

Every query counts every row by its event time, however late it arrived,
which is the final result a streaming run reaches once all input is in.
Each ``*_SQL`` constant states the same result in plain SQL over the tables
(DuckDB dialect) and is used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, micros, plus, utc_date
from eventide.operators import windows as win
from eventide.plans.common import clicks

TEN_S = micros(10)


def url_views_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per URL per 10 s tumbling window, with the window bounds."""
    df = clicks(spark, data_dir).where(F.col("url").isNotNull())
    return win.tumbling_counts(df, "ts", TEN_S, ["url"]).select(
        "url", "window_start", "window_end", "cnt")


URL_VIEWS_PER_WINDOW_SQL = """
SELECT url, ts - to_microseconds(epoch_us(ts) % 10000000) AS window_start,
       ts - to_microseconds(epoch_us(ts) % 10000000) + INTERVAL 10 SECOND AS window_end,
       count(*) AS cnt
FROM page_events WHERE url IS NOT NULL GROUP BY ALL
"""


def _user_counts(spark: SparkSession, data_dir: str, size_us: int) -> DataFrame:
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    return win.tumbling_counts(df, "ts", size_us, ["user_id"]).select(
        "user_id", "window_start", "window_end", "cnt")


def user_clicks_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user per 1000 s tumbling window."""
    return _user_counts(spark, data_dir, micros(1000))


USER_CLICKS_PER_WINDOW_SQL = """
SELECT user_id, ts - to_microseconds(epoch_us(ts) % 1000000000) AS window_start,
       ts - to_microseconds(epoch_us(ts) % 1000000000) + INTERVAL 1000 SECOND AS window_end,
       count(*) AS cnt
FROM page_events WHERE user_id IS NOT NULL GROUP BY ALL
"""


def user_clicks_per_2s_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user per 2 s tumbling window."""
    return _user_counts(spark, data_dir, micros(2))


USER_CLICKS_PER_2S_WINDOW_SQL = """
SELECT user_id, ts - to_microseconds(epoch_us(ts) % 2000000) AS window_start,
       ts - to_microseconds(epoch_us(ts) % 2000000) + INTERVAL 2 SECOND AS window_end,
       count(*) AS cnt
FROM page_events WHERE user_id IS NOT NULL GROUP BY ALL
"""


def unique_visitors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per 10 s tumbling window.

    Users are de-duplicated per (window, user) with a partial aggregate
    before the shuffle, then counted per window.
    """
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = (df.groupBy(floor_to(F.col("ts"), TEN_S).alias("window_start"), "user_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.groupBy("window_start").agg(F.count(F.lit(1)).alias("uv"))
                    .select("window_start", plus(F.col("window_start"), TEN_S)
                            .alias("window_end"), "uv"))


UNIQUE_VISITORS_PER_WINDOW_SQL = """
SELECT ts - to_microseconds(epoch_us(ts) % 10000000) AS window_start,
       ts - to_microseconds(epoch_us(ts) % 10000000) + INTERVAL 10 SECOND AS window_end,
       count(DISTINCT user_id) AS uv
FROM page_events WHERE user_id IS NOT NULL GROUP BY ALL
"""


def pv_per_visitor_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per distinct visitor, 10 s windows sliding by 2 s.

    Views need no user, so they are counted apart from the visitors.
    """
    size, slide = micros(10), micros(2)
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    views = win.sliding_counts(df, "ts", size, slide, [], out="pv")
    return (views.join(win.sliding_visitors(df, "ts", size, slide, "user_id"), "window_start")
                 .withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv"))
                 .select("window_start", "window_end", "pv", "uv", "pv_per_uv"))


PV_PER_VISITOR_SLIDING_SQL = """
WITH w AS (
  SELECT user_id, ts - to_microseconds(epoch_us(ts) % 2000000) - to_microseconds(k * 2000000) AS window_start
  FROM page_events, range(5) t(k) WHERE user_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(*) / count(DISTINCT user_id) AS pv_per_uv
FROM w GROUP BY ALL
"""


def mean_event_time_per_user_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean event time of each user's clicks per 20 s tumbling window.

    The mean is taken over offsets from the window start, which are below
    20,000 ms, so the sum stays exact for any realistic group size.
    """
    size = micros(20)
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    start = floor_to(F.col("ts"), size)
    ms = F.floor(F.unix_micros("ts") / 1000).cast("long")
    start_ms = F.floor(F.unix_micros(start) / 1000).cast("long")
    agg = (df.groupBy("user_id", start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("cnt"), F.sum(ms - start_ms).alias("_off")))
    mean_ms = (F.floor(F.unix_micros("window_start") / 1000).cast("long")
               + F.floor(F.col("_off") / F.col("cnt")).cast("long"))
    return agg.select("user_id", "window_start",
                      plus(F.col("window_start"), size).alias("window_end"),
                      "cnt", F.timestamp_millis(mean_ms).alias("mean_ts"))


MEAN_EVENT_TIME_PER_USER_WINDOW_SQL = """
WITH r AS (
  SELECT user_id, ts - to_microseconds(epoch_us(ts) % 20000000) AS window_start,
         epoch_us(ts) // 1000 AS ms FROM page_events WHERE user_id IS NOT NULL)
SELECT user_id, window_start, window_start + INTERVAL 20 SECOND AS window_end,
       count(*) AS cnt,
       window_start + to_milliseconds(CAST(sum(ms - epoch_us(window_start) // 1000) // count(*) AS BIGINT)) AS mean_ts
FROM r GROUP BY user_id, window_start
"""


def pv_uv_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views, exact unique visitors and views per visitor per URL."""
    hour = micros(1, "h")
    df = clicks(spark, data_dir).where(F.col("url").isNotNull())
    per_user = (df.groupBy("url", floor_to(F.col("ts"), hour).alias("window_start"),
                           "user_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    agg = per_user.groupBy("url", "window_start").agg(
        F.sum("_n").alias("pv"), F.count("user_id").alias("uv"))
    return agg.select(
        "url", "window_start", plus(F.col("window_start"), hour).alias("window_end"),
        "pv", "uv",
        F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv")).alias("pv_per_uv"))


PV_UV_PER_HOUR_SQL = """
SELECT url, ts - to_microseconds(epoch_us(ts) % 3600000000) AS window_start,
       ts - to_microseconds(epoch_us(ts) % 3600000000) + INTERVAL 1 HOUR AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) END AS pv_per_uv
FROM page_events WHERE url IS NOT NULL GROUP BY ALL
"""


def user_clicks_gapped_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 10 s windows starting every 5 minutes."""
    size = micros(10)
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    return (win.gapped_windows(df, "ts", size, micros(5, "min"))
               .groupBy("user_id", "window_start", "window_end")
               .agg(F.count(F.lit(1)).alias("cnt")))


USER_CLICKS_GAPPED_SLIDING_SQL = """
SELECT user_id, ts - to_microseconds(epoch_us(ts) % 300000000) AS window_start,
       ts - to_microseconds(epoch_us(ts) % 300000000) + INTERVAL 10 SECOND AS window_end,
       count(*) AS cnt
FROM page_events
WHERE user_id IS NOT NULL AND epoch_us(ts) % 300000000 < 10000000
GROUP BY ALL
"""


def session_windows_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user session; a gap of more than 2 s ends a session."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    return win.sessions(df, "user_id", "ts", "event_id", micros(2), micros(1, "min"))


SESSION_WINDOWS_PER_USER_SQL = """
WITH o AS (
  SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev_ts
  FROM page_events WHERE user_id IS NOT NULL),
s AS (
  SELECT user_id, ts,
         sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 2000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 2 SECOND AS session_end,
       count(*) AS cnt
FROM s GROUP BY user_id, sid
"""


def session_pv_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily roll-up of the 2 s-gap sessions: per user and UTC day of the
    session start, the number of sessions, their clicks, the most clicks in
    one session and the longest span from a session's first to last click,
    in milliseconds. A session crossing midnight counts on the day it began.

    The sessions are already one row each, so this is a grouped count with
    a map-side partial aggregate; a user with most of the clicks still has
    at most one row per session to shuffle."""
    s = session_windows_per_user(spark, data_dir)
    span_ms = F.unix_millis("session_end") - F.unix_millis("session_start") - F.lit(2000)
    return (s.groupBy("user_id", utc_date(F.col("session_start")).alias("day"))
             .agg(F.count(F.lit(1)).alias("sessions"),
                  F.sum("cnt").alias("clicks"),
                  F.max("cnt").alias("longest_session_clicks"),
                  F.max(span_ms).alias("longest_session_ms")))


SESSION_PV_PER_USER_DAY_SQL = f"""
WITH s AS ({SESSION_WINDOWS_PER_USER_SQL})
SELECT user_id, CAST(timezone('UTC', session_start) AS DATE) AS day,
       count(*) AS sessions, sum(cnt) AS clicks, max(cnt) AS longest_session_clicks,
       max(epoch_ms(session_end) - epoch_ms(session_start)) - 2000 AS longest_session_ms
FROM s GROUP BY ALL
"""


def map_state_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user per 10 ms bucket (the bucketed count kept in keyed
    state by the streaming form)."""
    size = micros(10, "ms")
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    return (df.groupBy("user_id", floor_to(F.col("ts"), size).alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select("user_id", "bucket_start",
                      plus(F.col("bucket_start"), size).alias("bucket_end"), "cnt"))


MAP_STATE_WINDOW_COUNTS_SQL = """
SELECT user_id, ts - to_microseconds(epoch_us(ts) % 10000) AS bucket_start,
       ts - to_microseconds(epoch_us(ts) % 10000) + INTERVAL 10 MILLISECOND AS bucket_end,
       count(*) AS cnt
FROM page_events WHERE user_id IS NOT NULL GROUP BY ALL
"""
