"""Late-data queries: row labels, final counts, firing traces, watermarks.

Settings follow the shop's URL-view job: 2 s out-of-orderness, 10 s
windows, 60 s allowed lateness. Labels depend only on the stored arrival
order, never on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, floor_div, micros, utc_date
from eventide.operators import lateness as lt
from eventide.operators.ordered import ordered_scan
from eventide.plans.common import (GLOBAL_CHUNK_US, arrival_order, clicks,
                                   seconds_to_hours)
from eventide.plans.ingest import CLICK_LINE_PARSE_CTE, parsed_click_lines
from eventide.session import cut_lineage
from eventide.sources import clicklog

DELAY_US = micros(2)
WINDOW_US = micros(10)
LATENESS_US = micros(60)


def labelled_clicks(spark: SparkSession, data_dir: str, previous=()) -> DataFrame:
    return lt.label_rows(clicks(spark, data_dir), "ts", arrival_order(), F.col("arrival_ts"),
                         GLOBAL_CHUNK_US, DELAY_US, WINDOW_US, LATENESS_US,
                         previous=previous, super_chunk=seconds_to_hours)


def late_row_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct click labelled on_time, late or too_late.

    Repeated deliveries share their arrival time, so they meet in one chunk
    and the later copy is recognised by its predecessor's event id; copies
    always receive the same label.
    """
    labelled = labelled_clicks(spark, data_dir, previous=["event_id"])
    first_copies = labelled.where(F.col("prev_event_id").isNull()
                                  | (F.col("prev_event_id") != F.col("event_id")))
    return first_copies.select("event_id", "url", "ts", "window_start", "label")


_LABELS_SQL = """
WITH s AS (
  SELECT *, epoch_us(max(ts) OVER (ORDER BY arrival_ts, event_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 2000000 AS wm,
         epoch_us(ts) - epoch_us(ts) % 10000000 + 10000000 AS wend
  FROM page_events),
l AS (
  SELECT *, ts - to_microseconds(epoch_us(ts) % 10000000) AS window_start,
         CASE WHEN wm IS NULL OR wm < wend THEN 'on_time'
              WHEN wm < wend + 60000000 THEN 'late' ELSE 'too_late' END AS label
  FROM s)
"""

LATE_ROW_LABELS_SQL = _LABELS_SQL + """
SELECT DISTINCT event_id, url, ts, window_start, label FROM l
"""


def url_views_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final views per URL and 10 s window, late rows within 60 s included.
    ``too_late_clicks`` is the side output of the rows left out."""
    return lt.counts_with_lateness(labelled_clicks(spark, data_dir), "url").select(
        "url", "window_start", "window_end", "cnt")


URL_VIEWS_LATE_DATA_SQL = _LABELS_SQL + """
SELECT url, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS cnt
FROM l WHERE url IS NOT NULL AND label <> 'too_late' GROUP BY url, window_start
"""


def too_late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the URL-view job: clicks past the allowed lateness."""
    return lt.too_late_rows(labelled_clicks(spark, data_dir)).select(
        "event_id", "user_id", "url", "ts", "arrival_ts")


def late_window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of every URL window: the on-time firing, then one per
    late row with the count raised by one."""
    return lt.window_firings(labelled_clicks(spark, data_dir), "url", arrival_order()).select(
        "url", "window_start", "fire_no", "cnt")


LATE_WINDOW_FIRINGS_SQL = _LABELS_SQL + """
, o AS (SELECT url, window_start, sum(CASE WHEN label = 'on_time' THEN 1 ELSE 0 END) AS o
        FROM l WHERE url IS NOT NULL GROUP BY ALL),
j AS (SELECT url, window_start,
             row_number() OVER (PARTITION BY url, window_start ORDER BY arrival_ts, event_id) AS j
      FROM l WHERE url IS NOT NULL AND label = 'late')
SELECT url, window_start, 1 AS fire_no, o AS cnt FROM o WHERE o > 0
UNION ALL
SELECT j.url, j.window_start, j + CASE WHEN o > 0 THEN 1 ELSE 0 END, o + j
FROM j JOIN o USING (url, window_start)
"""


def watermark_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-delay watermark each click meets: greatest earlier event
    time minus 1 ms, null for the first row."""
    df = clicks(spark, data_dir).select("event_id", "ts", "arrival_ts")
    scanned = ordered_scan(df, [], arrival_order(),
                           bucket_id(F.col("arrival_ts"), GLOBAL_CHUNK_US),
                           maxes={"_seen": (F.col("ts"), True)},
                           super_chunk=seconds_to_hours)
    wm = F.timestamp_micros(F.unix_micros("_seen") - F.lit(1000))
    return scanned.select("event_id", "ts", wm.alias("watermark"))


WATERMARK_PER_ROW_SQL = """
SELECT event_id, ts,
       max(ts) OVER (ORDER BY arrival_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 1 MILLISECOND AS watermark
FROM page_events
"""


def labelled_log_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsed_click_lines(spark, data_dir)
    accepted = cut_lineage(clicklog.accepted_clicks(parsed, extra=("received",)))  # parse once for all scans
    order = [F.col("received"), F.col("line_id")]
    return lt.label_rows(accepted, "ts", order, F.col("received"), GLOBAL_CHUNK_US,
                         DELAY_US, WINDOW_US, LATENESS_US, super_chunk=seconds_to_hours)


def log_url_views_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole late-data job from raw log lines: parse (rejects take no
    part), label against the watermark in (received, line_id) order, and
    count URL views per 10 s window with 60 s lateness."""
    return lt.counts_with_lateness(labelled_log_clicks(spark, data_dir), "url").select(
        "url", "window_start", "window_end", "cnt")


def too_late_log_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the log job: parsed clicks past the allowed lateness."""
    return lt.too_late_rows(labelled_log_clicks(spark, data_dir)).select(
        "line_id", "user_id", "url", "ts", "received")


LOG_URL_VIEWS_LATE_DATA_SQL = CLICK_LINE_PARSE_CTE + """
, c AS (SELECT line_id, url, received, ms * 1000 AS us FROM parsed WHERE ok),
s AS (
  SELECT *, max(us) OVER (ORDER BY received, line_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000000 AS wm,
         us - (((us % 10000000) + 10000000) % 10000000) AS ws
  FROM c),
l AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 10000000 THEN 'on_time'
                 WHEN wm < ws + 70000000 THEN 'late' ELSE 'too_late' END AS label
  FROM s)
SELECT url, timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 10000000)) AS window_end, count(*) AS cnt
FROM l WHERE label <> 'too_late' GROUP BY url, ws
"""


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival, how far clicks lag behind the greatest event time
    that came before them, to choose a watermark delay.

    Lags fold into a count for each whole millisecond, over which the exact
    percentiles are read off."""
    df = clicks(spark, data_dir).select("event_id", "ts", "arrival_ts")
    scanned = ordered_scan(df, [], arrival_order(), bucket_id(F.col("arrival_ts"), GLOBAL_CHUNK_US),
                           maxes={"_seen": (F.col("ts"), True)}, super_chunk=seconds_to_hours)
    lag_us = F.greatest(F.lit(0), F.coalesce(F.unix_micros("_seen") - F.unix_micros("ts"), F.lit(0)))
    lags = scanned.select(utc_date(F.col("arrival_ts")).alias("day"), lag_us.alias("us"))
    counts = lags.groupBy("day", (-floor_div(-F.col("us"), 1000)).alias("ms")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col("us") > micros(s)).alias(f"over_{s}s") for s in (2, 5)))
    upto = F.sum("n").over(Window.partitionBy("day").orderBy("ms"))
    total = F.sum("n").over(Window.partitionBy("day"))
    walked = counts.withColumn("upto", upto).withColumn("total", total)
    return walked.groupBy("day").agg(
        F.sum("n").alias("clicks"), F.sum("over_2s").alias("over_2s"), F.sum("over_5s").alias("over_5s"),
        *(F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("ms"))).alias(f"p{p}_ms") for p in (50, 95, 99)),
        F.max("ms").alias("max_ms"))


WATERMARK_DELAY_REPORT_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, epoch_us(ts) AS us,
                  max(epoch_us(ts)) OVER (ORDER BY arrival_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM page_events),
l AS (SELECT day, greatest(0, coalesce(seen - us, 0)) AS lag FROM s),
r AS (SELECT day, lag, (lag + 999) // 1000 AS ms, row_number() OVER (PARTITION BY day ORDER BY lag) AS i,
             count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, count(*) AS clicks, count(*) FILTER (lag > 2000000) AS over_2s, count(*) FILTER (lag > 5000000) AS over_5s,
       min(ms) FILTER (100 * i >= 50 * n) AS p50_ms, min(ms) FILTER (100 * i >= 95 * n) AS p95_ms,
       min(ms) FILTER (100 * i >= 99 * n) AS p99_ms, max(ms) AS max_ms
FROM r GROUP BY day
"""
