"""Click log ingest, its quarantine, topic rewrite and stream unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import event_text
from eventide.functions.time import bucket_id, micros
from eventide.operators.ordered import ordered_scan
from eventide.plans.common import GLOBAL_CHUNK_US, clicks, seconds_to_hours
from eventide.session import cut_lineage
from eventide.sources import clicklog
from eventide.sources.tables import read_table

PAGE_EVENTS_DELAY_US = micros(2)
CLICK_LINES_DELAY_US = micros(5)
TOPIC_SUFFIX = "kafka"


def parsed_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicklog.parse_click_lines(read_table(spark, data_dir, "click_lines"))


def click_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks of the log lines that parse."""
    return clicklog.accepted_clicks(parsed_click_lines(spark, data_dir))


CLICK_LINE_PARSE_CTE = r"""
WITH p AS (SELECT line_id, value, received, string_split(value, ',') AS parts FROM click_lines),
t AS (
  SELECT line_id, value, received, len(parts) >= 3 AS enough,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw_ms
  FROM p),
m AS (
  SELECT *, CASE WHEN enough AND regexp_full_match(coalesce(raw_ms, ''), '[+-]?[0-9]+')
                 THEN TRY_CAST(raw_ms AS BIGINT) END AS ms FROM t),
parsed AS (
  SELECT *, coalesce(ms BETWEEN -9223372036854775 AND 9223372036854775, false) AS ok FROM m)
"""

CLICK_LOG_INGEST_SQL = CLICK_LINE_PARSE_CTE + r"""
SELECT line_id, user_id, url, timezone('UTC', make_timestamp(ms * 1000)) AS ts
FROM parsed WHERE ok
"""


def click_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines that fail to parse, unchanged, with their line ids."""
    return clicklog.rejected_lines(parsed_click_lines(spark, data_dir))


CLICK_LOG_REJECTS_SQL = CLICK_LINE_PARSE_CTE + "SELECT line_id, value FROM parsed WHERE NOT ok"


def topic_click_rewrite(spark: SparkSession, data_dir: str,
                        suffix: str = TOPIC_SUFFIX) -> DataFrame:
    """Parsed clicks rewritten with a suffix on user and URL, as the text
    value written to the target topic (no key)."""
    clicks_df = click_log_ingest(spark, data_dir)
    value = event_text(F.concat(F.col("user_id"), F.lit(suffix)),
                       F.concat(F.col("url"), F.lit(suffix)), F.col("ts"))
    return clicks_df.select("line_id", value.alias("value"))


def union_click_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed click stream and the parsed click log as one stream, with
    duplicates kept."""
    typed = clicks(spark, data_dir).select(
        F.lit("page_events").alias("source"), F.col("event_id").alias("id"),
        "user_id", "url", "ts")
    logged = click_log_ingest(spark, data_dir).select(
        F.lit("click_lines").alias("source"), F.col("line_id").alias("id"),
        "user_id", "url", "ts")
    return typed.unionByName(logged)


UNION_CLICK_STREAMS_SQL = CLICK_LINE_PARSE_CTE + r"""
SELECT 'page_events' AS source, event_id AS id, user_id, url, ts FROM page_events
UNION ALL
SELECT 'click_lines', line_id, user_id, url, timezone('UTC', make_timestamp(ms * 1000))
FROM parsed WHERE ok
"""


def union_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark of the merged click stream as each row passes.

    Rows of both inputs are merged in arrival order (arrival time, then
    source, then id). Each input's watermark is the greatest event time it
    has delivered before the row, minus its own delay (2 s for page_events,
    5 s for click_lines) and 1 ms; the merged watermark is the smaller of
    the two, and null until both inputs have delivered a row.
    """
    typed = clicks(spark, data_dir).select(
        F.lit("page_events").alias("source"), F.col("event_id").alias("id"),
        "ts", F.col("arrival_ts").alias("arrived"))
    parsed = parsed_click_lines(spark, data_dir)
    logged = clicklog.accepted_clicks(parsed, extra=("received",)).select(
        F.lit("click_lines").alias("source"), F.col("line_id").alias("id"),
        "ts", F.col("received").alias("arrived"))
    merged = cut_lineage(typed.unionByName(logged))  # parse once for all scans
    is_pe = F.col("source") == "page_events"
    scanned = ordered_scan(
        merged, [], [F.col("arrived"), F.col("source"), F.col("id")],
        bucket_id(F.col("arrived"), GLOBAL_CHUNK_US), position="seq",
        maxes={"_pe": (F.when(is_pe, F.col("ts")), True),
               "_cl": (F.when(~is_pe, F.col("ts")), True)},
        super_chunk=seconds_to_hours)
    pe_wm = F.unix_micros("_pe") - F.lit(PAGE_EVENTS_DELAY_US + 1000)
    cl_wm = F.unix_micros("_cl") - F.lit(CLICK_LINES_DELAY_US + 1000)
    wm = F.when(F.col("_pe").isNotNull() & F.col("_cl").isNotNull(),
                F.timestamp_micros(F.least(pe_wm, cl_wm)))
    return scanned.select("seq", "source", "id", "ts",
                          F.timestamp_micros(pe_wm).alias("page_events_watermark"),
                          F.timestamp_micros(cl_wm).alias("click_lines_watermark"),
                          wm.alias("watermark"))


TOPIC_CLICK_REWRITE_SQL = CLICK_LINE_PARSE_CTE + r"""
, f AS (
  SELECT line_id, user_id, url, make_timestamp(ms * 1000) AS t,
         coalesce(nullif(regexp_replace(lpad(CAST(((ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0+$', ''), ''), '0') AS frac
  FROM parsed WHERE ok)
SELECT line_id,
       'Event{user=''' || user_id || 'kafka'', url=''' || url || 'kafka'', timestamp='
       || strftime(t, '%Y-%m-%d %H:%M:%S') || '.' || frac || '}' AS value
FROM f
"""
