"""Journeys over rows that are easy to get wrong, and how often they read and
shuffle the clicks."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import journeys
from tables import make_tables, ms

MINUTE, HOUR = 60_000, 3_600_000


def click(number, user, url, ts):
    return number, user, url, ms(ts), ms(number)


def final_plan(df) -> str:
    """The plan as it ran, with reused shuffles."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_purchase_journeys_shuffle_clicks_once(spark, monkeypatch):
    folder = make_tables(spark, page_events=[click(1, "ann", "./home", 0)], purchases=[("o1", "ann", ms(1))])
    first_scan = []

    def remember(df):
        first_scan.append(df)
        return df

    monkeypatch.setattr(journeys, "cut_lineage", remember)
    journeys.purchase_journeys(spark, folder)
    plan = final_plan(first_scan[0])
    assert sum("FileScan" in line and "page_events" in line for line in plan.splitlines()) == 1
    assert "ReusedExchange" in plan


def test_purchase_journeys_of_odd_rows(spark):
    seen = [click(1, "ann", "./home", 59 * MINUTE),
            click(2, "ann", None, 61 * MINUTE),              # a page without a name, in the next hour
            click(3, "ann", "./cart", 3 * HOUR),
            click(4, "ann", "./late", 3 * HOUR),             # the same instant as the orders
            click(5, None, "./home", 3 * HOUR),
            click(6, "bob", None, 9 * HOUR)]
    bought = [("o1", "ann", ms(3 * HOUR)), ("o2", "ann", ms(3 * HOUR)), ("o3", "ann", ms(58 * MINUTE)),
              ("o4", "bob", ms(11 * HOUR)), ("o5", "bob", ms(11 * HOUR + 1)), ("o6", "eve", ms(0)),
              ("o7", "ann", ms(62 * MINUTE))]
    folder = make_tables(spark, page_events=seen + seen[:4] * 2, purchases=bought * 2)
    times = [F.unix_millis(c).alias(c) for c in ("order_ts", "journey_start")]
    got = journeys.purchase_journeys(spark, folder).select(
        "order_id", "user_id", times[0], "clicks", times[1], "entry_url", "last_url")
    assert sorted(map(tuple, got.collect())) == [
        ("o1", "ann", 3 * HOUR, 4, 59 * MINUTE, "./home", "./late"),
        ("o2", "ann", 3 * HOUR, 4, 59 * MINUTE, "./home", "./late"),
        ("o3", "ann", 58 * MINUTE, 0, None, None, None),
        ("o4", "bob", 11 * HOUR, 1, 9 * HOUR, None, None),
        ("o5", "bob", 11 * HOUR + 1, 0, None, None, None),
        ("o6", "eve", 0, 0, None, None, None),
        ("o7", "ann", 62 * MINUTE, 2, 59 * MINUTE, "./home", None)]


def test_purchase_journeys_without_rows(spark):
    assert journeys.purchase_journeys(spark, make_tables(spark)).count() == 0
