"""The interval join sorts by time bucket first, and pairs odd rows as before."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from tables import ms

ORDERS = [("ann", "o1", ms(10_000)), ("ann", "o1", ms(10_000)), (None, "o2", ms(10_000)), ("bob", "o3", None),
          ("eve", None, ms(-1))]
CLICKS = [("ann", 1, ms(5_000)), ("ann", 2, ms(4_999)), ("ann", 3, ms(20_000)), ("ann", 4, ms(20_001)),
          (None, 5, ms(10_000)), ("bob", 6, ms(0)), ("eve", 7, ms(-5_000)), ("eve", 7, ms(-5_000)), ("eve", 8, None)]


def joined(spark, orders, clicks):
    left = spark.createDataFrame(orders, "user string, order string, order_ts timestamp")
    right = spark.createDataFrame(clicks, "user string, click long, click_ts timestamp")
    return interval_join(left.hint("merge"), right, "user", "order_ts", "click_ts", -5_000_000, 10_000_000)


def test_both_sides_are_sorted_by_bucket_first(spark):
    plan = joined(spark, ORDERS, CLICKS)._jdf.queryExecution().executedPlan().toString()
    sorts = [line.split("Sort [")[1] for line in plan.splitlines() if "Sort [" in line]
    assert len(sorts) == 2 and all(keys.startswith("_bucket") for keys in sorts)


def test_null_keys_null_times_and_repeated_rows(spark):
    got = joined(spark, ORDERS, CLICKS)
    assert got.columns == ["user", "order", "order_ts", "click", "click_ts"]
    pairs = got.select("user", F.coalesce("order", F.lit("-")), "click").collect()
    assert sorted(map(tuple, pairs)) == [
        ("ann", "o1", 1), ("ann", "o1", 1), ("ann", "o1", 3), ("ann", "o1", 3), ("eve", "-", 7), ("eve", "-", 7)]
    assert joined(spark, [], CLICKS).count() == joined(spark, ORDERS, []).count() == 0
