"""Row-level click queries: projections, filters, fan-out, routing, layout.

None of these needs a shuffle except the two layout queries, whose whole
point is a given partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import transforms as tr
from eventide.plans.common import clicks
from eventide.sources.tables import read_table

ROUTED_USERS = ("nova7", "quillfox", "tamsin_x")
MARKED_USER = "nova7"
HOME = "./home"


def click_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click projected to its user, as stored."""
    return clicks(spark, data_dir).select("event_id", "user_id")


CLICK_USERS_SQL = "SELECT event_id, user_id FROM page_events"


def home_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose URL is exactly the home page (pushed down to the scan)."""
    return clicks(spark, data_dir).where(F.col("url") == F.lit(HOME))


HOME_PAGE_CLICKS_SQL = "SELECT * FROM page_events WHERE url = './home'"


def click_fields_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per click: position 0 its URL, position 1 its user."""
    return tr.fields_to_rows(clicks(spark, data_dir), "event_id", ["url", "user_id"])


CLICK_FIELDS_TO_ROWS_SQL = """
SELECT event_id, 0 AS pos, url AS value FROM page_events
UNION ALL SELECT event_id, 1 AS pos, user_id AS value FROM page_events
"""


def user_click_marker(spark: SparkSession, data_dir: str,
                      user: str = MARKED_USER) -> DataFrame:
    """A marker text for one named user's clicks, the URL for everyone else."""
    df = clicks(spark, data_dir)
    return df.select("event_id", tr.marker_or("user_id", user, "url").alias("value"))


USER_CLICK_MARKER_SQL = """
SELECT event_id, CASE WHEN user_id = 'nova7' THEN user_id || 'clicks' || user_id ELSE url END AS value
FROM page_events
"""


def events_by_user_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click tagged with its output: one of three named users, or main.
    ``write_routes`` writes each route to its own folder in one pass."""
    df = clicks(spark, data_dir)
    return df.select("event_id", "user_id", "url", "ts",
                     tr.route(F.col("user_id"), ROUTED_USERS).alias("route"))


EVENTS_BY_USER_ROUTE_SQL = """
SELECT event_id, user_id, url, ts,
       CASE WHEN user_id = 'nova7' THEN 'nova7' WHEN user_id = 'quillfox' THEN 'quillfox'
            WHEN user_id = 'tamsin_x' THEN 'tamsin_x' ELSE 'main' END AS route
FROM page_events
"""


def write_routes(routed: DataFrame, out_dir: str) -> None:
    """One scan, one folder per route (``route=<name>``)."""
    routed.write.mode("overwrite").partitionBy("route").parquet(out_dir)


def url_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each click's URL in code points, per-task set-up and tear-down."""
    return tr.url_lengths_in_tasks(clicks(spark, data_dir))


URL_LENGTHS_SQL = "SELECT event_id, CAST(length(url) AS INTEGER) AS url_length FROM page_events"


def rebalance_events(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The clicks spread over ``n`` partitions of equal size (within one row)."""
    return tr.rebalance_exact(clicks(spark, data_dir), n)


REBALANCE_EVENTS_SQL = "SELECT event_id, user_id, url, ts, arrival_ts FROM page_events"


def site_visits_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site visits laid out in four partitions, row to partition siteid mod 2."""
    df = read_table(spark, data_dir, "site_visits")
    df = df.withColumn("partition_id", F.pmod(F.col("siteid"), F.lit(2)).cast("int"))
    return tr.place_in_partitions(df, 4, F.col("partition_id"))


SITE_VISITS_PARTITIONED_SQL = """
SELECT siteid, citycode, username, pv, CAST(((siteid % 2) + 2) % 2 AS INTEGER) AS partition_id
FROM site_visits
"""


def tagged_int_long_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """An INT stream (siteid) and a BIGINT stream (non-null pv) merged into
    one text stream, each value tagged with its source type."""
    visits = read_table(spark, data_dir, "site_visits")
    ints = visits.select(F.concat(F.lit("Integer:"), F.col("siteid").cast("string"))
                         .alias("value"))
    longs = visits.where(F.col("pv").isNotNull()).select(
        F.concat(F.lit("Long:"), F.col("pv").cast("string")).alias("value"))
    return ints.unionByName(longs)


TAGGED_INT_LONG_MERGE_SQL = """
SELECT 'Integer:' || CAST(siteid AS VARCHAR) AS value FROM site_visits
UNION ALL SELECT 'Long:' || CAST(pv AS VARCHAR) FROM site_visits WHERE pv IS NOT NULL
"""
