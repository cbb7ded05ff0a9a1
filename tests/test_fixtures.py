"""Small literal inputs with hand-derived answers, at the durations the
shop's jobs use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans import (clicks as click_plans, delivery, ingest, joins, lateness,
                            payments, ranking, rolling, rules, timers, windows,
                            words)
from tables import clicks, make_tables, ms

# Two users; equal greatest times, an earlier time arriving last, a null URL.
ROLLING = [("ana", "./a", 5000), ("ben", "./b", 9999), ("ana", "./c", 5000), ("ana", "./d", 4000),
           ("ben", None, 9998)]


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def rolling_dir(spark):
    return make_tables(spark, page_events=clicks(ROLLING))


def test_word_counts(spark):
    d = make_tables(spark, documents=[(1, "to be\nor not\nto be to", "en", "s", 0), (2, "be", "en", "s", 0)])
    got = dict(rows(words.word_count_batch(spark, d), "word", "cnt"))
    assert got == {"to": 3, "be": 3, "or": 1, "not": 1}
    trace = rows(words.word_count_running(spark, d).where("word = 'be'"), "doc_id", "pos", "cnt")
    assert trace == [(1, 2, 1), (1, 6, 2), (2, 1, 3)]


def test_word_splitting_edges(spark):
    # Doubled, leading and trailing spaces, an empty line, a line of spaces, a tab.
    d = make_tables(spark, documents=[(1, " a  b \n\n   \nc\td", "en", "s", 0)])
    got = rows(words.word_count_running(spark, d), "pos", "word")
    assert got == [(1, ""), (2, "a"), (3, ""), (4, "b"), (5, ""), (6, "c\td")]


def test_filter_and_fanout(spark):
    d = make_tables(spark, page_events=clicks([("u", "./home", 1), ("v", "./home ", 2), ("w", "./HOME", 3)]))
    assert rows(click_plans.home_page_clicks(spark, d), "user_id") == [("u",)]
    fan = click_plans.click_fields_to_rows(spark, d).orderBy("event_id", "pos")
    assert [r.value for r in fan.collect()] == ["./home", "u", "./home ", "v", "./HOME", "w"]
    assert rows(click_plans.url_lengths(spark, d), "url_length") == [(6,), (6,), (7,)]


def test_final_aggregates(spark, rolling_dir):
    d = rolling_dir
    assert rows(rolling.clicks_per_user(spark, d), "user_id", "cnt") == [("ana", 3), ("ben", 2)]
    first = rows(rolling.first_url_max_time_per_user(spark, d), "user_id", "url", F.unix_millis("ts"))
    assert first == [("ana", "./a", 5000), ("ben", "./b", 9999)]
    latest = rows(rolling.latest_click_per_user(spark, d), "user_id", "url", F.unix_millis("ts"))
    assert latest == [("ana", "./a", 5000), ("ben", "./b", 9999)]
    upsert = rows(delivery.latest_url_upsert(spark, d), "hash", "user_id", "url")
    assert upsert == [("Events", "ana", "./d"), ("Events", "ben", "./b")]


def test_leader_updates(spark, rolling_dir):
    got = rows(rolling.most_active_user_updates(spark, rolling_dir), "pos", "user_id", "cnt")
    assert got == [(1, "ana", 1), (2, "ben", 1), (3, "ana", 2), (4, "ana", 3)]


def test_window_counts(spark):
    d = make_tables(spark, page_events=clicks([("u", "./a", t) for t in (1999, 2000, 3999, 4000, 999_999, 1_000_000)]))
    short = rows(windows.user_clicks_per_2s_window(spark, d), F.unix_millis("window_start"), "cnt")
    assert short == [(0, 1), (2000, 2), (4000, 1), (998_000, 1), (1_000_000, 1)]
    assert [r[0] for r in rows(windows.user_clicks_per_window(spark, d), "cnt")] == [1, 5]


def test_top_urls(spark):
    # Clicks on both sides of window edges; ./x and ./y tie in one window.
    d = make_tables(spark, page_events=clicks([
        ("u", "./x", 9999), ("u", "./x", 10_000), ("v", "./y", 10_000), ("v", "./y", 19_999), ("v", "./z", 20_000)]))
    got = rows(ranking.top_urls_sliding_window(spark, d), F.unix_millis("window_start"), "rank", "url", "cnt")
    expect = [(-10_000, 1, "./x", 1), (0, 1, "./x", 2), (0, 2, "./y", 2), (10_000, 1, "./y", 2),
              (10_000, 2, "./x", 1), (10_000, 3, "./z", 1), (20_000, 1, "./z", 1)]
    assert got == expect
    two = rows(ranking.top_urls_from_counts(spark, d), F.unix_millis("window_start"), "rank", "url")
    assert two == [(w, r, u) for w, r, u, _ in expect if r <= 2]


def test_sql_and_changelog(spark):
    # A null URL isn't counted, neither as a user's first click nor later.
    d = make_tables(spark, page_events=clicks([
        ("u", "./a", 1), ("u", None, 2), ("u", "./b", 3), ("v", None, 4), ("v", "./c", 5)]))
    assert rows(rolling.clicks_per_user_sql(spark, d), "user_id", "cnt") == [("u", 2), ("v", 1)]
    assert rows(rolling.url_select_one_user(spark, d, "v").where("url is not null"), "url") == [("./c",)]
    log = rows(rolling.changelog_clicks_per_user(spark, d), "user_id", "op", "cnt")
    assert log == sorted([("u", "+I", 1), ("u", "-U", 1), ("u", "+U", 2), ("v", "+I", 0), ("v", "-U", 0), ("v", "+U", 1)])


def test_window_join_and_cogroup(spark):
    left = [("a", 1000), ("b", 1000), ("a", 2000), ("b", 2000)]
    right = [("a", 3000), ("b", 4000), ("a", 4500), ("b", 5500)]
    d = make_tables(
        spark, page_events=clicks([(k, "./x", t) for k, t in left]),
        purchases=[(f"o{i}", k, ms(t)) for i, (k, t) in enumerate(right)])
    pairs = rows(joins.window_join_clicks_purchases(spark, d), "user_id",
                 F.unix_millis("window_start"))
    assert pairs == [("a", 0)] * 4 + [("b", 0)] * 2
    groups = rows(joins.window_cogroup_clicks_purchases(spark, d), "user_id",
                  F.unix_millis("window_start"), F.size("click_ids"), "order_ids")
    assert groups == [("a", 0, 2, ["o0", "o2"]), ("b", 0, 2, ["o1"]), ("b", 5000, 0, ["o3"])]


def test_interval_join_bounds(spark):
    times = (4999, 5000, 20_000, 20_001)
    d = make_tables(spark, page_events=clicks([("u", "./a", t) for t in times] + [("U", "./a", 10_000)]),
                    purchases=[("o", "u", ms(10_000))])
    got = rows(joins.interval_join_purchases_clicks(spark, d), "user_id", F.unix_millis("click_ts"))
    assert got == [("u", 5000), ("u", 20_000)]


def test_reconciliation(spark):
    # Callback after 0, 5000 and 5001 ms, 1 ms early, one side only, and a
    # repeated app record whose earliest time counts.
    app = {"a": [1000], "b": [1000], "c": [1000], "d": [1000], "e": [1000], "g": [9000, 1000]}
    callback = {"a": 1000, "b": 6000, "c": 6001, "d": 999, "f": 1000, "g": 9500}
    d = make_tables(
        spark, app_payments=[(o, "app", ms(t)) for o, times in app.items() for t in times],
        provider_payments=[(o, "web", None, ms(t)) for o, t in callback.items()])
    got = rows(payments.payment_reconciliation(spark, d), "order_id", "label")
    both = [(o, label) for o in "cdg" for label in ("app_missing", "provider_missing")]
    assert got == sorted([("a", "matched"), ("b", "matched"), ("e", "provider_missing"), ("f", "app_missing"), *both])



def test_reconciliation_delays(spark):
    day = 86_400_000
    app = [("o1", "app", ms(1000)), ("o2", "app", ms(1000)), ("o3", "app", ms(1000)),
           ("o4", "app", ms(1000)), ("o5", "app", ms(1000)), ("o1", "app", ms(3000)),
           ("o6", "app", ms(day - 1000)), ("o7", "app", ms(day + 500)),
           ("o8", "app", ms(10_000)), ("o9", "app", ms(10_000))]
    provider = [("o1", "app", "success", ms(1000)), ("o2", "app", "success", ms(1100)),
                ("o3", "app", "success", ms(1100)), ("o4", "app", "success", ms(5000)),
                ("o5", "app", "success", ms(6000)), ("o6", "app", "success", ms(day + 1000)),
                ("o7", "app", "success", ms(day + 1500)), ("o8", "app", "success", ms(9000)),
                ("o9", "app", "success", ms(15_001))]
    d = make_tables(spark, app_payments=app, provider_payments=provider)
    got = rows(payments.reconciliation_delay_per_day(spark, d), "day", "matched",
               "p50_delay_ms", "p95_delay_ms", "max_delay_ms")
    # Day 0 delays 0, 100, 100, 2000 (callback after midnight), 4000, 5000;
    # o8 (callback first) and o9 (5001 ms) are not matched.
    assert [(str(r[0]),) + r[1:] for r in got] == [
        ("1970-01-01", 6, 100, 5000, 5000), ("1970-01-02", 1, 1000, 1000, 1000)]


def test_session_days(spark):
    day = 86_400_000
    d = make_tables(spark, page_events=clicks([
        ("u", "./a", 0), ("u", "./a", 1000), ("u", "./a", 3000), ("u", "./a", 6000),
        (None, "./a", 100), ("u", "./a", day - 1000), ("u", "./a", day + 500),
        ("v", "./a", 5000), ("u", "./a", day + 10_000), ("u", "./a", 1000)]))
    got = rows(windows.session_pv_per_user_day(spark, d), "user_id", "day", "sessions",
               "clicks", "longest_session_clicks", "longest_session_ms")
    assert [(r[0], str(r[1])) + r[2:] for r in got] == [
        ("u", "1970-01-01", 3, 7, 4, 3000), ("u", "1970-01-02", 1, 1, 1, 0),
        ("v", "1970-01-01", 1, 1, 1, 0)]


@pytest.mark.parametrize("second_from,expected", [(2000, [2]), (2001, [1]), (9000, [1])])
def test_rule_versions(spark, second_from, expected):
    # The pair (view, cart) meets whichever rule is active at its second action.
    d = make_tables(
        spark, user_actions=[(1, "u", "view", ms(1000)), (2, "u", "cart", ms(2000)), (3, "u", "cart ", ms(3000))],
        action_rules=[(1, "view", "cart", ms(0)), (2, "view", "cart", ms(second_from))])
    assert [r[0] for r in rows(rules.action_rule_matches(spark, d), "rule_id")] == expected


def test_timers(spark):
    d = make_tables(spark, page_events=clicks([("v", "./a", 1000), ("u", "./b", 11_000)]))
    got = rows(timers.event_time_followups(spark, d).where("kind = 'timer'"), "user_id",
               F.unix_millis("at"))
    assert got == [("u", 21_000), ("v", 11_000)]
    p = make_tables(spark, page_events=clicks([("u", "./a", t)
                                               for t in (1000, 5000, 11000, 12000, 40000)]))
    got = rows(timers.periodic_pv_reports(spark, p), F.unix_millis("fire_ts"), "pv")
    assert got == [(11000, 3), (22000, 4), (50000, 5)]


def test_late_data(spark):
    times = [1000, 11000, 9000, 12000, 8000, 71999, 7000, 72000, 6000]
    d = make_tables(spark, page_events=clicks([("u", "./a", t) for t in times]))
    labels = dict(rows(lateness.late_row_labels(spark, d), F.unix_millis("ts"), "label"))
    assert labels[8000] == labels[7000] == "late"
    assert labels[6000] == "too_late"
    assert {labels[t] for t in (1000, 11000, 9000, 12000, 71999, 72000)} == {"on_time"}
    fires = rows(lateness.late_window_firings(spark, d).where("window_start = timestamp_millis(0)"),
                 "fire_no", "cnt")
    assert fires == [(1, 2), (2, 3), (3, 4)]
    final = rows(lateness.url_views_late_data(spark, d), F.unix_millis("window_start"), "cnt")
    assert final[0] == (0, 4)


def test_small_inputs(spark):
    # A made-up log line with a user, a URL and an epoch time.
    d = make_tables(spark, click_lines=[
        (1, "kim, ./prod?id=4, 10000", ms(0)), (2, "kim, ./a, -9223372036854775808", ms(1)),
        (3, "kim, ./a, 9223372036854775807", ms(2)), (4, "kim, ./a, 9007199254740993", ms(3))],
                    site_visits=[(i, 0, "u", i) for i in range(1, 9)])
    # Times near the ends of the 64-bit range are rejects; far times keep their milliseconds.
    parsed = rows(ingest.click_log_ingest(spark, d), "user_id", "url", F.unix_millis("ts"))
    assert parsed == [("kim", "./a", 9007199254740993), ("kim", "./prod?id=4", 10000)]
    assert rows(ingest.click_log_rejects(spark, d), "line_id") == [(2,), (3,)]
    text = {r.line_id: r.value for r in ingest.topic_click_rewrite(spark, d).collect()}
    assert text[1] == "Event{user='kimkafka', url='./prod?id=4kafka', timestamp=1970-01-01 00:00:10.0}"
    assert text[4].endswith(".993}")
    assert lateness.log_url_views_late_data(spark, d).count() == 2
    tagged = {r.value for r in click_plans.tagged_int_long_merge(spark, d).collect()}
    assert {"Integer:1", "Long:8"} <= tagged and len(tagged) == 16
    laid = click_plans.site_visits_partitioned(spark, d)
    assert laid.rdd.getNumPartitions() == 4
    where = rows(laid.select("siteid", F.spark_partition_id().alias("p")), "siteid", "p")
    assert where == [(s, s % 2) for s in range(1, 9)]


def test_wide_cells(spark):
    d = make_tables(spark, page_events=clicks([("u", "./a", 1), ("v", "./b", 2),
                                               ("w", "./a", 3)]))
    got = rows(delivery.wide_column_upsert(spark, d), "row_key", "family", "qualifier", "value")
    assert got == [("rowkey", "info", "./a", "1"), ("rowkey", "info", "./b", "1")]
