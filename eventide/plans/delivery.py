"""What the click sinks deliver: text lines for files, buffered flushes for
an external writer, the latest URL per user for a key-value hash, and
wide-column cells. Each query returns the rows a sink receives; the
``eventide.sinks`` functions send them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import event_text
from eventide.plans.common import arrival_order, clicks
from eventide.sinks import buffered, keyvalue

FLUSH_SIZE = 10
HASH_NAME = "Events"


def click_lines_for_files(df: DataFrame) -> DataFrame:
    return df.select("event_id", event_text(F.col("user_id"), F.col("url"),
                                            F.col("ts")).alias("line"))


def click_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click's text line, as written by ``sinks.files.write_lines``."""
    return click_lines_for_files(clicks(spark, data_dir))


CLICK_FILE_SINK_SQL = """
SELECT event_id,
       'Event{user=''' || coalesce(user_id, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timestamp=' || strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') || '.'
       || coalesce(nullif(regexp_replace(lpad(CAST(epoch_ms(ts) % 1000 AS VARCHAR), 3, '0'), '0+$', ''), ''), '0')
       || '}' AS line
FROM page_events
"""


def buffered_sink_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with the id of the ten-row flush that carries it to the
    writer (``sinks.buffered.deliver`` sends exactly this layout)."""
    df = clicks(spark, data_dir).select("event_id", "user_id", "url", "ts")
    return buffered.flush_layout(df, FLUSH_SIZE)


def latest_url_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'Events' hash after all clicks: each user's last-arrived URL."""
    return keyvalue.latest_values(clicks(spark, data_dir), "user_id", "url",
                                  arrival_order(), HASH_NAME)


LATEST_URL_UPSERT_SQL = """
SELECT 'Events' AS hash, user_id, arg_max(url, (arrival_ts, event_id)) AS url
FROM page_events WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY user_id
"""


def wide_column_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-column cells after all puts: one per distinct URL."""
    return keyvalue.wide_cells(clicks(spark, data_dir), "url")


WIDE_COLUMN_UPSERT_SQL = """
SELECT DISTINCT 'rowkey' AS row_key, 'info' AS family, url AS qualifier, '1' AS value
FROM page_events WHERE url IS NOT NULL
"""
