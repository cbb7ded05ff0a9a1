"""Timer queries: event-time and processing-time follow-ups, periodic PV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros, plus
from eventide.operators import timers as tm
from eventide.plans.common import clicks

FOLLOWUP_US = micros(10)
PERIOD_US = micros(10)
CHUNK_US = micros(1, "h")


def event_time_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """An arrival row per click and a timer row 10 s later per user and
    instant (timers asking for the same instant fire once)."""
    return tm.followups(clicks(spark, data_dir), "user_id", "ts", "event_id", FOLLOWUP_US)


EVENT_TIME_FOLLOWUPS_SQL = """
SELECT 'arrival' AS kind, user_id, event_id, ts AS at FROM page_events WHERE user_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'timer', user_id, CAST(NULL AS BIGINT), ts + INTERVAL 10 SECOND
FROM page_events WHERE user_id IS NOT NULL
"""


def processing_time_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the wall-clock instant it is processed and the
    instant its follow-up is due, 10 s later on the processing machine's
    clock. The streaming form fires the follow-up with a processing-time
    timer; in batch all rows share the query's current time."""
    now = F.current_timestamp()
    return clicks(spark, data_dir).select(
        "event_id", "user_id", now.alias("processed_at"),
        plus(now, FOLLOWUP_US).alias("fire_at"))


def periodic_pv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the firings of a 10 s report timer armed by a click when
    none is pending, each with the user's cumulative click count."""
    return tm.periodic_reports(clicks(spark, data_dir), "user_id", "ts", PERIOD_US, CHUNK_US)


PERIODIC_PV_REPORTS_SQL = """
WITH RECURSIVE r AS (
  SELECT user_id, epoch_us(ts) AS us FROM page_events WHERE user_id IS NOT NULL),
chain(user_id, fire) AS (
  SELECT user_id, min(us) + 10000000 FROM r GROUP BY user_id
  UNION ALL
  SELECT c.user_id, (SELECT min(us) FROM r WHERE r.user_id = c.user_id AND r.us > c.fire) + 10000000
  FROM chain c
  WHERE EXISTS (SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.us > c.fire))
SELECT c.user_id, timezone('UTC', make_timestamp(c.fire)) AS fire_ts,
       (SELECT count(*) FROM r WHERE r.user_id = c.user_id AND r.us <= c.fire) AS pv
FROM chain c
"""
