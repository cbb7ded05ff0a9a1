"""Per-user rolling results over the click stream in arrival order.

Arrival order is (arrival_ts, event_id); repeated deliveries of a click are
separate arrivals. Final per-user values use aggregates with a partial
(map-side) step, so a very active user costs no more than its share of
map tasks. Per-row traces (running counts, previous click, leader updates)
use ``ordered_scan``, which scans each user in arrival-minute chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import ordered_scan
from eventide.session import cut_lineage
from eventide.plans.common import (GLOBAL_CHUNK_US, arrival_chunk, arrival_order,
                                   clicks, seconds_to_hours)

CLICK_VIEW = "clicks"
SELECTED_USER = "nova7"
RECENT_N = 10
COUNT_WINDOW = 10
COUNT_SLIDE = 2


def _arrival_key():
    return F.struct(F.col("arrival_ts"), F.col("event_id"))


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per non-null user over the whole stream."""
    return (clicks(spark, data_dir).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt")))


CLICKS_PER_USER_SQL = """
SELECT user_id, count(*) AS cnt FROM page_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def register_click_view(spark: SparkSession, df: DataFrame, name: str = CLICK_VIEW) -> str:
    """Register a click stream or table as a SQL view and return its name."""
    df.createOrReplaceTempView(name)
    return name


def clicks_per_user_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT user, COUNT(url) ... GROUP BY user`` over the click view."""
    view = register_click_view(spark, clicks(spark, data_dir))
    return spark.sql(f"SELECT user_id, count(url) AS cnt FROM {view} GROUP BY user_id")


CLICKS_PER_USER_SQL_SQL = "SELECT user_id, count(url) AS cnt FROM page_events GROUP BY user_id"


def url_select_one_user(spark: SparkSession, data_dir: str,
                        user: str = SELECTED_USER) -> DataFrame:
    """SQL selection of one user's clicks (append-only on a stream)."""
    view = register_click_view(spark, clicks(spark, data_dir))
    return spark.sql(
        f"SELECT url, user_id, event_id FROM {view} WHERE user_id = :user",
        args={"user": user})


URL_SELECT_ONE_USER_SQL = """
SELECT url, user_id, event_id FROM page_events WHERE user_id = 'nova7'
"""


def first_url_max_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest event time per user, carried on the first-arrived row's URL."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    return df.groupBy("user_id").agg(F.min_by("url", _arrival_key()).alias("url"),
                                      F.max("ts").alias("ts"))


FIRST_URL_MAX_TIME_PER_USER_SQL = """
SELECT user_id, arg_min_null(url, (arrival_ts, event_id)) AS url, max(ts) AS ts
FROM page_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def latest_click_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole click with the greatest event time per user; the earliest
    arrival wins among equal times."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    rank = F.struct((-F.unix_micros("ts")).alias("neg_ts"), F.col("arrival_ts"),
                    F.col("event_id"))
    best = F.min_by(F.struct("event_id", "url", "ts"), rank).alias("b")
    return df.groupBy("user_id").agg(best).select(
        "user_id", "b.event_id", "b.url", "b.ts")


LATEST_CLICK_PER_USER_SQL = """
SELECT user_id, event_id, url, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, arrival_ts, event_id) AS r
  FROM page_events WHERE user_id IS NOT NULL) WHERE r = 1
"""


def first_url_last_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold per user: first-arrived URL, last-arrived event time, row count."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    return df.groupBy("user_id").agg(
        F.min_by("url", _arrival_key()).alias("url"),
        F.max_by("ts", _arrival_key()).alias("ts"),
        F.count(F.lit(1)).alias("cnt"))


FIRST_URL_LAST_TIME_PER_USER_SQL = """
SELECT user_id, arg_min_null(url, (arrival_ts, event_id)) AS url,
       arg_max_null(ts, (arrival_ts, event_id)) AS ts, count(*) AS cnt
FROM page_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def _user_scan(df: DataFrame, **kwargs) -> DataFrame:
    return ordered_scan(df, ["user_id"], arrival_order(), arrival_chunk(), **kwargs)


def running_clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with its user's count so far."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    return _user_scan(df, position="cnt").select("event_id", "user_id", "cnt")


RUNNING_CLICKS_PER_USER_SQL = """
SELECT event_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, event_id) AS cnt
FROM page_events WHERE user_id IS NOT NULL
"""


def previous_click_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the same user's previous click in arrival order."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    out = _user_scan(df, position="n", previous=["event_id", "url"])
    return out.select("user_id", "n", "event_id", "url", "prev_event_id", "prev_url")


PREVIOUS_CLICK_PER_USER_SQL = """
SELECT user_id,
       row_number() OVER w AS n, event_id, url,
       lag(event_id) OVER w AS prev_event_id, lag(url) OVER w AS prev_url
FROM page_events WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, event_id)
"""


def recent_clicks_per_user(spark: SparkSession, data_dir: str, n: int = RECENT_N) -> DataFrame:
    """Per user, the event ids of the last ``n`` arrivals (oldest first) and
    the user's total. A scan in reverse arrival order numbers each user's
    rows from the newest, so only ``n`` rows per user are kept and joined
    with the per-user totals; no join ever sees all rows of a user."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    newest_first = [F.col("arrival_ts").desc(), F.col("event_id").desc()]
    rev = ordered_scan(df.select("user_id", "event_id", "arrival_ts"), ["user_id"],
                       newest_first, -arrival_chunk(), position="_r")
    last = (rev.where(F.col("_r") <= n)
               .groupBy("user_id")
               .agg(F.sort_array(F.collect_list(F.struct((-F.col("_r")).alias("o"),
                                                         "event_id"))).alias("_l")))
    totals = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return last.join(totals, "user_id").select(
        "user_id", F.col("_l.event_id").alias("recent"), "total")


RECENT_CLICKS_PER_USER_SQL = """
WITH r AS (
  SELECT user_id, event_id,
         row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, event_id) AS n,
         count(*) OVER (PARTITION BY user_id) AS total
  FROM page_events WHERE user_id IS NOT NULL)
SELECT user_id, list(event_id ORDER BY n) AS recent, total FROM r
WHERE n > total - 10 GROUP BY user_id, total
"""


def count_window_per_user(spark: SparkSession, data_dir: str,
                          size: int = COUNT_WINDOW, every: int = COUNT_SLIDE) -> DataFrame:
    """On every second click of a user, the window of its last ten clicks:
    count and first and last event ids. The first id comes from an
    equi-join on (user, position), which spreads a busy user over tasks."""
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    pos = _user_scan(df.select("user_id", "event_id", "arrival_ts"), position="k")
    fired = pos.where(F.col("k") % every == 0).select(
        "user_id", "k", F.col("event_id").alias("last_event_id"),
        F.greatest(F.lit(1), F.col("k") - (size - 1)).alias("_first_k"))
    firsts = pos.select("user_id", F.col("k").alias("_first_k"),
                        F.col("event_id").alias("first_event_id"))
    return fired.join(firsts, ["user_id", "_first_k"]).select(
        "user_id", "k", F.least(F.col("k"), F.lit(size)).cast("long").alias("cnt"),
        "first_event_id", "last_event_id")


COUNT_WINDOW_PER_USER_SQL = """
WITH r AS (
  SELECT user_id, event_id,
         row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, event_id) AS k
  FROM page_events WHERE user_id IS NOT NULL)
SELECT a.user_id, a.k, least(a.k, 10) AS cnt, b.event_id AS first_event_id, a.event_id AS last_event_id
FROM r a JOIN r b ON a.user_id = b.user_id AND b.k = greatest(1, a.k - 9)
WHERE a.k % 2 = 0
"""


def changelog_clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the per-user count of non-null URLs: ``+I`` for a new
    user, then ``-U``/``+U`` for each change, in arrival order. A null user
    is a group of its own."""
    df = clicks(spark, data_dir).withColumn("_k", F.struct("user_id"))
    scanned = ordered_scan(
        df.select("_k", "url", "arrival_ts", "event_id"), ["_k"], arrival_order(),
        arrival_chunk(), position="_n", counts={"_c": F.col("url").isNotNull()})
    first = scanned.where(F.col("_n") == 1).select(
        F.col("_k.user_id").alias("user_id"), F.lit("+I").alias("op"), F.col("_c").alias("cnt"))
    changes = scanned.where((F.col("_n") > 1) & F.col("url").isNotNull())
    pairs = changes.select(
        F.col("_k.user_id").alias("user_id"),
        F.explode(F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("_c") - 1).alias("cnt")),
            F.struct(F.lit("+U").alias("op"), F.col("_c").alias("cnt")))).alias("e"))
    return first.unionByName(pairs.select("user_id", "e.op", "e.cnt"))


CHANGELOG_CLICKS_PER_USER_SQL = """
WITH r AS (
  SELECT user_id, url,
         row_number() OVER w AS n,
         count(url) OVER (w ROWS UNBOUNDED PRECEDING) AS c
  FROM page_events WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, event_id))
SELECT user_id, '+I' AS op, c AS cnt FROM r WHERE n = 1
UNION ALL SELECT user_id, '-U', c - 1 FROM r WHERE n > 1 AND url IS NOT NULL
UNION ALL SELECT user_id, '+U', c FROM r WHERE n > 1 AND url IS NOT NULL
"""


def most_active_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival at which its user reaches or passes the top count so far.

    Two ordered scans: the user's running count per user, then over all rows
    the greatest running count of earlier rows and the row's position. Equal
    repeated rows are ordered by their running count in the second scan so
    both scans agree on which copy came first. The first scan's rows are
    written to the checkpoint folder once, since the second scan reads them
    in two branches.
    """
    df = clicks(spark, data_dir).where(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "arrival_ts")
    counted = cut_lineage(_user_scan(df, position="c"))
    overall = ordered_scan(
        counted, [], arrival_order() + [F.col("c")], arrival_chunk(GLOBAL_CHUNK_US),
        position="pos", maxes={"_m": (F.col("c"), True)}, super_chunk=seconds_to_hours)
    leaders = overall.where(F.col("c") >= F.coalesce(F.col("_m"), F.lit(0)))
    return leaders.select("pos", "event_id", "user_id", F.col("c").alias("cnt"))


MOST_ACTIVE_USER_UPDATES_SQL = """
WITH r AS (
  SELECT event_id, user_id, arrival_ts,
         row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, event_id) AS c
  FROM page_events WHERE user_id IS NOT NULL),
p AS (
  SELECT *, row_number() OVER (ORDER BY arrival_ts, event_id, c) AS pos FROM r),
m AS (
  SELECT *, coalesce(max(c) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS m
  FROM p)
SELECT pos, event_id, user_id, c AS cnt FROM m WHERE c >= m
"""
