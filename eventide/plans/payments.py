"""Payment reconciliation: app records against provider callbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.functions.time import micros, utc_date
from eventide.operators import joins as jn
from eventide.sources.tables import read_table

APP_WAIT_US = micros(5)
PROVIDER_WAIT_US = 0
MATCHED, PROVIDER_MISSING, APP_MISSING = "matched", "provider_missing", "app_missing"


def label_reconciled(pairs: DataFrame) -> DataFrame:
    """Label reconciled pairs matched / provider_missing / app_missing."""
    label = (F.when(F.col("app_ts").isNotNull() & F.col("provider_ts").isNotNull(),
                    F.lit(MATCHED))
              .when(F.col("provider_ts").isNull(), F.lit(PROVIDER_MISSING))
              .otherwise(F.lit(APP_MISSING)))
    return pairs.select("order_id", "app_ts", "provider_ts", label.alias("label"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: matched when the provider callback comes at most 5 s after
    the app record (and not before it); otherwise one unmatched row per side.
    Status and channel are not compared; repeats after the first are ignored."""
    app = read_table(spark, data_dir, "app_payments")
    provider = read_table(spark, data_dir, "provider_payments")
    pairs = jn.reconcile(app, provider, "order_id", "ts", APP_WAIT_US, PROVIDER_WAIT_US,
                         "app_ts", "provider_ts")
    return label_reconciled(pairs)


PAYMENT_RECONCILIATION_SQL = """
WITH a AS (SELECT order_id, min(ts) AS app_ts FROM app_payments GROUP BY order_id),
p AS (SELECT order_id, min(ts) AS provider_ts FROM provider_payments GROUP BY order_id),
m AS (SELECT a.order_id, app_ts, provider_ts FROM a JOIN p USING (order_id)
      WHERE provider_ts BETWEEN app_ts AND app_ts + INTERVAL 5 SECOND)
SELECT order_id, app_ts, provider_ts, 'matched' AS label FROM m
UNION ALL
SELECT order_id, app_ts, NULL, 'provider_missing' FROM a WHERE order_id NOT IN (SELECT order_id FROM m)
UNION ALL
SELECT order_id, NULL, provider_ts, 'app_missing' FROM p WHERE order_id NOT IN (SELECT order_id FROM m)
"""


def reconciliation_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation outcomes per UTC day (of the app record, else of the
    callback) and label."""
    rec = payment_reconciliation(spark, data_dir)
    day = utc_date(F.coalesce(F.col("app_ts"), F.col("provider_ts")))
    return (rec.groupBy(day.alias("day"), "label")
               .agg(F.count(F.lit(1)).alias("cnt")))


RECONCILIATION_DAILY_SUMMARY_SQL = f"""
WITH r AS ({PAYMENT_RECONCILIATION_SQL})
SELECT CAST(timezone('UTC', coalesce(app_ts, provider_ts)) AS DATE) AS day, label, count(*) AS cnt
FROM r GROUP BY ALL
"""


# Percentiles reported per day, as whole percents.
DELAY_PERCENTS = (50, 95)


def reconciliation_delay_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the app record: the number of matched orders and the
    median, 95th percentile and greatest delay of the provider callback after
    the app record, in whole milliseconds.

    Percentiles are exact nearest-rank values: the smallest delay whose
    running count reaches ceil(matched * p / 100). A matched delay lies
    within the 5 s matching bound, so every day first folds into a histogram
    of at most 5001 (day, delay) counts with a map-side partial count; the
    running count then walks that histogram, which stays the same size
    however many orders a day holds. No day's rows are sorted or gathered in
    one task."""
    # Matched rows are those with both times; stating it as two not-null
    # tests (instead of the label) lets the optimizer make the outer join inner.
    matched = payment_reconciliation(spark, data_dir).where(
        F.col("app_ts").isNotNull() & F.col("provider_ts").isNotNull())
    delay_ms = F.floor((F.unix_micros("provider_ts") - F.unix_micros("app_ts")) / 1000)
    hist = (matched.groupBy(utc_date(F.col("app_ts")).alias("day"),
                            delay_ms.cast("long").alias("delay_ms"))
                   .agg(F.count(F.lit(1)).alias("n")))
    by_day = Window.partitionBy("day")
    walked = hist.select(
        "day", "delay_ms",
        F.sum("n").over(by_day.orderBy("delay_ms")
                        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .alias("upto"),
        F.sum("n").over(by_day).alias("total"))

    def nearest_rank(pct: int):
        rank = F.expr(f"(total * {pct} + 99) div 100")
        return F.min(F.when(F.col("upto") >= rank, F.col("delay_ms"))).alias(f"p{pct}_delay_ms")

    return walked.groupBy("day").agg(
        F.max("total").alias("matched"),
        *[nearest_rank(p) for p in DELAY_PERCENTS],
        F.max("delay_ms").alias("max_delay_ms"))


RECONCILIATION_DELAY_PER_DAY_SQL = f"""
WITH r AS ({PAYMENT_RECONCILIATION_SQL}),
m AS (SELECT CAST(timezone('UTC', app_ts) AS DATE) AS day,
             (epoch_us(provider_ts) - epoch_us(app_ts)) // 1000 AS delay_ms
      FROM r WHERE label = 'matched'),
o AS (SELECT day, delay_ms,
             row_number() OVER (PARTITION BY day ORDER BY delay_ms) AS rn,
             count(*) OVER (PARTITION BY day) AS total
      FROM m)
SELECT day, max(total) AS matched,
       min(CASE WHEN rn >= (total * 50 + 99) // 100 THEN delay_ms END) AS p50_delay_ms,
       min(CASE WHEN rn >= (total * 95 + 99) // 100 THEN delay_ms END) AS p95_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM o GROUP BY day
"""


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order known to the shop, the app or the provider, with its first
    payment and first confirmation, and whether it is paid and confirmed.

    The three tables meet in one grouping, reduced before the shuffle."""
    orders = read_table(spark, data_dir, "purchases").select(
        "order_id", "user_id", F.col("ts").alias("order_ts"))
    app = read_table(spark, data_dir, "app_payments").select("order_id", F.col("ts").alias("app_ts"))
    confirmed = F.when(F.lower("status") == "success", F.col("ts"))
    provider = read_table(spark, data_dir, "provider_payments").select(
        "order_id", confirmed.alias("confirmed_ts"))
    known = orders.unionByName(app, allowMissingColumns=True).unionByName(provider, allowMissingColumns=True)
    columns = ["user_id", "order_ts", "app_ts", "confirmed_ts"]
    return known.groupBy("order_id").agg(*(F.min(c).alias(c) for c in columns)).withColumn(
        "state", F.when(F.col("confirmed_ts").isNotNull(), "confirmed")
        .when(F.col("app_ts").isNotNull(), "unconfirmed").otherwise("unpaid"))


ORDER_PAYMENT_STATUS_SQL = """
WITH p AS (SELECT order_id, any_value(user_id) AS user_id, any_value(ts) AS order_ts FROM purchases GROUP BY order_id),
a AS (SELECT order_id, min(ts) AS app_ts FROM app_payments GROUP BY order_id),
c AS (SELECT order_id, min(ts) FILTER (lower(status) = 'success') AS confirmed_ts FROM provider_payments GROUP BY order_id)
SELECT order_id, user_id, order_ts, app_ts, confirmed_ts,
       CASE WHEN confirmed_ts IS NOT NULL THEN 'confirmed' WHEN app_ts IS NOT NULL THEN 'unconfirmed' ELSE 'unpaid' END AS state
FROM p FULL JOIN a USING (order_id) FULL JOIN c USING (order_id)
"""
