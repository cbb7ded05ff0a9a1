"""Results worked out by hand on a few rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans import journeys, lateness, payments
from tables import make_tables, ms

HOUR, DAY = 3_600_000, 86_400_000


def rows(df):
    times = [F.unix_millis(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
             for f in df.schema]
    return sorted(map(tuple, df.select(times).collect()), key=repr)


@pytest.fixture(scope="module")
def shop(spark):
    def click(number, user, url, ts, arrived):
        return number, user, url, ms(ts), ms(arrived)

    clicks = [click(1, "ann", "./home", 0, 1),
              click(2, "ann", "./cart", 2 * HOUR, 2),          # exactly 2 h later: the same visit
              click(2, "ann", "./cart", 2 * HOUR, 2),          # a copy
              click(3, "ann", "./home", 4 * HOUR + 1, 3),      # a new visit
              click(4, "bob", "./home", DAY, 4),
              click(5, "bob", "./home", DAY + 1000, 5),
              click(6, None, "./home", DAY + 9000, 6),
              click(7, "ann", None, 2 * DAY, 7),
              click(8, "bob", "./cart", DAY + 500, 8)]         # arrives late
    return make_tables(
        spark, page_events=clicks,
        purchases=[("o1", "ann", ms(2 * HOUR)), ("o1", "ann", ms(2 * HOUR)), ("o2", "ann", ms(9 * HOUR)),
                   ("o3", "bob", ms(DAY + 600))],
        app_payments=[("o1", "app", ms(50)), ("o1", "web", ms(40)), ("o4", "app", ms(7))],
        provider_payments=[("o1", "app", "fail", ms(1)), ("o1", "app", "SUCCESS", ms(3)), ("o1", "app", "success", ms(2)),
                           ("o4", "app", " success", ms(8)), ("o5", "app", None, ms(9)), ("o6", "app", "success", ms(9))],
        site_visits=[(1, 1, "u", 2**62), (1, 1, "u", 2**62), (1, None, "v", None), (2, 1, "u", -3)])


def test_page_flow(spark, shop):
    assert rows(journeys.page_flow(spark, shop)) == [
        ("./cart", "./home", 1, 1, 1.0), ("./home", "./cart", 2, 2, 1.0)]


def test_purchase_journeys(spark, shop):
    assert rows(journeys.purchase_journeys(spark, shop)) == [
        ("o1", "ann", 2 * HOUR, 2, 0, "./home", "./cart"),
        ("o2", "ann", 9 * HOUR, 0, None, None, None),
        ("o3", "bob", DAY + 600, 2, DAY, "./home", "./cart")]


def test_user_retention(spark, shop):
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert rows(journeys.user_retention(spark, shop)) == [
        (first, 0, 1, 1, 1.0), (first, 2, 1, 1, 1.0), (second, 0, 1, 1, 1.0)]


def test_order_payment_status(spark, shop):
    assert rows(payments.order_payment_status(spark, shop)) == [
        ("o1", "ann", 2 * HOUR, 40, 2, "confirmed"), ("o2", "ann", 9 * HOUR, None, None, "unpaid"),
        ("o3", "bob", DAY + 600, None, None, "unpaid"), ("o4", None, None, 7, None, "unconfirmed"),
        ("o5", None, None, None, None, "unpaid"), ("o6", None, None, None, 9, "confirmed")]


def test_watermarks(spark, shop):
    # Greatest event time before each row, less a millisecond.
    assert rows(lateness.watermark_per_row(spark, shop).drop("ts")) == [
        (1, None), (2, -1), (2, 2 * HOUR - 1), (3, 2 * HOUR - 1), (4, 4 * HOUR), (5, DAY - 1), (6, DAY + 999),
        (7, DAY + 8999), (8, 2 * DAY - 1)]
    lag = DAY - 500
    assert rows(lateness.watermark_delay_report(spark, shop)) == [
        (dt.date(1970, 1, 1), 9, 1, 1, 0, lag, lag, lag)]
