"""How users move through the shop: steps between pages, the browsing before
an order, and returning users.

A user's clicks are ordered by event time, so a late arrival takes its place
among the others. Neighbouring clicks belong together if they are at most two
hours apart. One user may hold a large share of all clicks; ordered scans by
hour keep every task small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, micros, utc_date
from eventide.operators.ordered import ordered_scan
from eventide.plans.common import clicks
from eventide.session import cut_lineage
from eventide.sources.tables import read_table

LONGEST_PAUSE_US = micros(2, "h")
CHUNK_US = micros(1, "h")


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page follows each other page, by how many users, and its
    share of all steps from that page."""
    seen = clicks(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("url").isNotNull())
    scanned = ordered_scan(seen, ["user_id"], [F.col("ts"), F.col("event_id")],
                           bucket_id(F.col("ts"), CHUNK_US), previous=["event_id", "url", "ts"])
    # Copies of a click are neighbours; the step into the first of them counts.
    steps = scanned.where(
        (F.col("prev_event_id") != F.col("event_id"))
        & (F.unix_micros("ts") - F.unix_micros("prev_ts") <= LONGEST_PAUSE_US))
    by_user = steps.groupBy(F.col("prev_url").alias("from_url"), F.col("url").alias("to_url"), "user_id").count()
    pairs = by_user.groupBy("from_url", "to_url").agg(
        F.sum("count").alias("steps"), F.count("*").alias("users"))
    return pairs.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_url")))


PAGE_FLOW_SQL = """
WITH c AS (SELECT DISTINCT event_id, user_id, url, ts FROM page_events
           WHERE user_id IS NOT NULL AND url IS NOT NULL),
n AS (SELECT *, lead(url) OVER w AS to_url, lead(ts) OVER w AS next_ts FROM c
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
p AS (SELECT url AS from_url, to_url, count(*) AS steps, count(DISTINCT user_id) AS users
      FROM n WHERE next_ts - ts <= INTERVAL 2 HOUR GROUP BY ALL)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_url) AS share FROM p
"""


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order the number of clicks that led to it, when and where they
    began, and the last page before it."""
    seen = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    orders = read_table(spark, data_dir, "purchases")
    # Shuffled by user and hour once: the search for copies and the first scan work within these partitions.
    both = (seen.select("user_id", "ts", F.lit(0).alias("kind"), "event_id", "url")
            .unionByName(orders.select("user_id", "ts", F.lit(1).alias("kind"), "order_id"), allowMissingColumns=True)
            .withColumn("hour", bucket_id(F.col("ts"), CHUNK_US))
            .where(F.col("user_id").isNotNull() & F.col("hour").isNotNull())
            .repartition("user_id", "hour"))
    is_click = F.col("kind") == 0
    # An order comes after the clicks of its own instant. Copies of a click are neighbours; the first of them counts.
    order = [F.col("ts"), F.col("kind"), F.col("event_id"), F.col("order_id")]
    event_before = F.lag("event_id").over(Window.partitionBy("user_id", "hour").orderBy(*order))
    walked = ordered_scan(
        both.withColumn("is_new", is_click & ~F.col("event_id").eqNullSafe(event_before)),
        ["user_id"], order, F.col("hour"), counts={"number": F.col("is_new")},
        maxes={"last_click": (F.when(is_click, F.struct("ts", "event_id", "url")), True)})
    follows = F.coalesce(F.unix_micros("ts") - F.unix_micros("last_click.ts") <= LONGEST_PAUSE_US, F.lit(False))
    # Of the clicks, only those that begin a visit matter from here on.
    visits = cut_lineage(  # the second scan reads it twice
        walked.where(~is_click | ~follows).select(
            "user_id", "ts", "kind", "event_id", "order_id", "number", follows.alias("led"),
            F.when(is_click, F.col("url")).otherwise(F.col("last_click.url")).alias("url")))
    entered = ordered_scan(
        visits, ["user_id"], order, bucket_id(F.col("ts"), CHUNK_US),
        maxes={"entry": (F.when(is_click, F.struct("ts", "event_id", "number", "url")), False)})
    led = F.col("led")
    return entered.where(~is_click).dropDuplicates(["order_id"]).select(
        "order_id", "user_id", F.col("ts").alias("order_ts"),
        F.when(led, F.col("number") - F.col("entry.number") + 1).otherwise(0).alias("clicks"),
        F.when(led, F.col("entry.ts")).alias("journey_start"),
        F.when(led, F.col("entry.url")).alias("entry_url"),
        F.when(led, F.col("url")).alias("last_url"))


PURCHASE_JOURNEYS_SQL = """
WITH c AS (SELECT DISTINCT event_id, user_id, url, ts FROM page_events WHERE user_id IS NOT NULL),
b AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 2 HOUR, true) AS begins FROM c
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS visit FROM b),
o AS (SELECT DISTINCT order_id, user_id, ts FROM purchases),
l AS (SELECT o.order_id, max(s.visit) AS visit FROM o JOIN s ON s.user_id = o.user_id AND s.ts <= o.ts
      GROUP BY o.order_id HAVING max(o.ts) - max(s.ts) <= INTERVAL 2 HOUR),
j AS (SELECT o.order_id, count(*) AS clicks, min(s.ts) AS journey_start,
             first(s.url ORDER BY s.ts, s.event_id) AS entry_url, last(s.url ORDER BY s.ts, s.event_id) AS last_url
      FROM o JOIN l USING (order_id) JOIN s ON s.user_id = o.user_id AND s.visit = l.visit AND s.ts <= o.ts
      GROUP BY o.order_id)
SELECT o.order_id, o.user_id, o.ts AS order_ts, coalesce(j.clicks, 0) AS clicks, journey_start, entry_url, last_url
FROM o LEFT JOIN j USING (order_id)
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    active = (clicks(spark, data_dir).where(F.col("user_id").isNotNull())
              .select("user_id", utc_date(F.col("ts")).alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("user_id"))  # a row a day for each user
    counts = (active.withColumn("cohort_day", first)
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no"))
              .agg(F.count("*").alias("users")))
    size = F.max(F.when(F.col("day_no") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("users") / F.col("cohort_size")))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM page_events
           WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS users, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM a JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day
"""
