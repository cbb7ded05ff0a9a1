"""Each extension-point example returns what the built-in form returns."""

from __future__ import annotations

import pytest

from eventide.functions.time import micros
from eventide.operators import extensions as ext
from eventide.plans import clicks as click_plans
from eventide.plans import joins, windows
from eventide.plans.common import clicks
from eventide.sources.tables import read_table
from helpers import sf_dir, spark_rows
from tables import clicks as click_rows
from tables import make_tables, ms

ROWS = [("a", "./home", 1000), ("b", "./x", 1500), ("a", None, 4999), ("a", "./y", 5000),
        (None, "./home", 6000), ("b", "./héllo\t", 12000), ("c", "./z", 12000),
        ("a", "./home", 12001), ("a", "./home", 12001)]


@pytest.fixture(scope="module")
def small(spark):
    purchases = [("o1", "a", ms(2000)), ("o2", "b", ms(1000)), ("o3", "d", ms(7000)),
                 ("o0", "a", ms(2000))]
    return make_tables(spark, page_events=click_rows(ROWS), purchases=purchases)


def test_scalar_udf_matches_builtin(spark):
    d = sf_dir("odd")
    got = clicks(spark, d).select("event_id", ext.code_point_length("url").alias("url_length"))
    assert spark_rows(got) == spark_rows(click_plans.url_lengths(spark, d))


def test_aggregate_udf_matches_builtin(spark, small):
    got = ext.mean_time_per_user_window(clicks(spark, small), micros(20))
    assert spark_rows(got) == spark_rows(windows.mean_event_time_per_user_window(spark, small))


def test_window_function_matches_builtin(spark, small):
    got = ext.distinct_users_per_window(clicks(spark, small), micros(10))
    assert spark_rows(got) == spark_rows(windows.unique_visitors_per_window(spark, small))


def test_cogroup_matches_builtin(spark, small):
    got = ext.cogroup_lists(clicks(spark, small), read_table(spark, small, "purchases"),
                            micros(5))
    assert spark_rows(got) == spark_rows(joins.window_cogroup_clicks_purchases(spark, small))


@pytest.mark.parametrize("data", ["small", "odd"])
def test_table_function_matches_builtin(spark, small, data):
    d = small if data == "small" else sf_dir(data)
    got = ext.sessions_per_user(clicks(spark, d), micros(2))
    assert spark_rows(got) == spark_rows(windows.session_windows_per_user(spark, d))
