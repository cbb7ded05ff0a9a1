"""Joins of clicks with purchases: window join, interval join, co-group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators import joins as jn
from eventide.plans.common import clicks
from eventide.sources.tables import read_table

WINDOW_US = micros(5)
BEFORE_US = micros(5)
AFTER_US = micros(10)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    c = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    p = read_table(spark, data_dir, "purchases").where(F.col("user_id").isNotNull())
    return c, p


def window_join_clicks_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click paired with every purchase of the same user in the same
    5 s tumbling window."""
    c, p = _inputs(spark, data_dir)
    c = c.select("user_id", "event_id", F.col("ts").alias("click_ts"))
    p = p.select("user_id", "order_id", F.col("ts").alias("order_ts"))
    return jn.window_join(c, p, "user_id", "click_ts", "order_ts", WINDOW_US).select(
        "user_id", "window_start", "event_id", "click_ts", "order_id", "order_ts")


WINDOW_JOIN_CLICKS_PURCHASES_SQL = """
SELECT c.user_id, c.ts - to_microseconds(epoch_us(c.ts) % 5000000) AS window_start,
       c.event_id, c.ts AS click_ts, p.order_id, p.ts AS order_ts
FROM page_events c JOIN purchases p
  ON c.user_id = p.user_id AND epoch_us(c.ts) // 5000000 = epoch_us(p.ts) // 5000000
"""


def interval_join_purchases_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the user's clicks from 5 s before to 10 s after."""
    c, p = _inputs(spark, data_dir)
    p = p.select("user_id", "order_id", F.col("ts").alias("order_ts"))
    c = c.select("user_id", "event_id", "url", F.col("ts").alias("click_ts"))
    return jn.interval_join(p, c, "user_id", "order_ts", "click_ts", -BEFORE_US,
                            AFTER_US).select(
        "user_id", "order_id", "order_ts", "event_id", "url", "click_ts")


INTERVAL_JOIN_PURCHASES_CLICKS_SQL = """
SELECT p.user_id, p.order_id, p.ts AS order_ts, c.event_id, c.url, c.ts AS click_ts
FROM purchases p JOIN page_events c
  ON p.user_id = c.user_id
 AND c.ts BETWEEN p.ts - INTERVAL 5 SECOND AND p.ts + INTERVAL 10 SECOND
"""


def window_cogroup_clicks_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 5 s window, the click ids and the order ids side by side."""
    c, p = _inputs(spark, data_dir)
    return jn.window_cogroup(
        c, p, "user_id", WINDOW_US,
        "ts", ["ts", "event_id"], "event_id", "click_ids",
        "ts", ["ts", "order_id"], "order_id", "order_ids")


WINDOW_COGROUP_CLICKS_PURCHASES_SQL = """
WITH u AS (
  SELECT user_id, epoch_us(ts) // 5000000 AS w, ts, event_id, NULL AS order_id FROM page_events
  WHERE user_id IS NOT NULL
  UNION ALL
  SELECT user_id, epoch_us(ts) // 5000000, ts, NULL, order_id FROM purchases
  WHERE user_id IS NOT NULL)
SELECT user_id, timezone('UTC', make_timestamp(w * 5000000)) AS window_start,
       timezone('UTC', make_timestamp(w * 5000000 + 5000000)) AS window_end,
       coalesce(list(event_id ORDER BY ts, event_id) FILTER (WHERE event_id IS NOT NULL), []) AS click_ids,
       coalesce(list(order_id ORDER BY ts, order_id) FILTER (WHERE order_id IS NOT NULL), []) AS order_ids
FROM u GROUP BY user_id, w
"""
