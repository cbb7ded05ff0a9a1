"""Top URLs per sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros
from eventide.operators import ranking
from eventide.operators import windows as win
from eventide.plans.common import clicks

SIZE = micros(20)
SLIDE = micros(10)


def url_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one: views per URL per 20 s window sliding by 10 s."""
    df = clicks(spark, data_dir).where(F.col("url").isNotNull())
    return win.sliding_counts(df, "ts", SIZE, SLIDE, ["url"])


def top_urls_sliding_window(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top 3 URLs by views per 20 s window sliding by 10 s; ties by URL."""
    counts = url_counts_sliding(spark, data_dir)
    return ranking.top_n(counts, ["window_start"], "cnt", "url", n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "cnt")


TOP_URLS_SLIDING_WINDOW_SQL = """
WITH w AS (
  SELECT url, ts - to_microseconds(epoch_us(ts) % 10000000) - to_microseconds(k * 10000000) AS window_start
  FROM page_events, range(2) t(k) WHERE url IS NOT NULL),
c AS (SELECT window_start, url, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank FROM c)
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end,
       CAST(rank AS INTEGER) AS rank, url, cnt
FROM r WHERE rank <= 3
"""


def top_urls_from_counts(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Two-stage top-N: per-URL window counts, then the top 2 per window."""
    return top_urls_sliding_window(spark, data_dir, n)


TOP_URLS_FROM_COUNTS_SQL = TOP_URLS_SLIDING_WINDOW_SQL.replace("rank <= 3", "rank <= 2")
