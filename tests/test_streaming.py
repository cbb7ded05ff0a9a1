"""Stream jobs: the final output equals the batch result, and a restart
from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventide.plans import ingest, rules, windows, words
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs, stateful
from helpers import sf_dir, spark_rows
from tables import make_tables, ms


def _split_into_files(spark, table, folder, parts, order_col):
    """Write a table into ``parts`` files ordered by ``order_col``; return
    their paths in order."""
    staged = os.path.join(tempfile.mkdtemp(prefix="eventide-split-"), "parts")
    table.repartitionByRange(parts, order_col).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    return [os.path.join(staged, f) for f in files]


def _arrive(paths, folder):
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_page_event_ingest_restarts_without_loss(spark):
    src = sf_dir("sf0.001")
    table = read_table(spark, src, "page_events")
    work = tempfile.mkdtemp(prefix="eventide-ingest-")
    arriving = os.path.join(work, "in")
    files = _split_into_files(spark, table, arriving, 4, "arrival_ts")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _arrive(files[:2], arriving)
    jobs.run_to_end(jobs.ingest_page_events(spark, arriving, out, ck, max_files_per_trigger=1))
    _arrive(files[2:], arriving)
    jobs.run_to_end(jobs.ingest_page_events(spark, arriving, out, ck, max_files_per_trigger=1))
    got = spark.read.schema(SCHEMAS["page_events"]).parquet(out)
    assert spark_rows(got) == spark_rows(table)


def test_registered_ingest_reads_whole_table(spark):
    d = sf_dir("sf0.001")
    assert spark_rows(jobs.page_event_ingest(spark, d)) == spark_rows(
        read_table(spark, d, "page_events"))


def test_word_count_stream_equals_batch_after_restart(spark):
    d = sf_dir("sf0.001")
    docs = read_table(spark, d, "documents")
    work = tempfile.mkdtemp(prefix="eventide-words-")
    arriving = os.path.join(work, "in")
    files = _split_into_files(spark, docs, arriving, 3, "doc_id")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _arrive(files[:1], arriving)
    jobs.run_to_end(jobs.stream_word_counts(spark, arriving, out, ck, max_files_per_trigger=1))
    _arrive(files[1:], arriving)
    jobs.run_to_end(jobs.stream_word_counts(spark, arriving, out, ck, max_files_per_trigger=1))
    assert spark_rows(jobs.latest_counts(spark, out)) == spark_rows(
        words.word_count_batch(spark, d))


def test_url_views_stream_emits_each_window_once(spark):
    d = sf_dir("sf0.001")
    table = read_table(spark, d, "page_events")
    work = tempfile.mkdtemp(prefix="eventide-views-")
    arriving = os.path.join(work, "in")
    files = _split_into_files(spark, table, arriving, 3, "arrival_ts")
    # A far-future row moves the watermark past every real window; its own
    # window is dropped from the output.
    sentinel = spark.createDataFrame(
        [(-1, "sentinel", "./sentinel", ms(4_000_000_000_000), ms(4_000_000_000_000))],
        SCHEMAS["page_events"])
    sentinel.coalesce(1).write.parquet(os.path.join(work, "sentinel"))
    sentinel_file = [os.path.join(work, "sentinel", f)
                     for f in os.listdir(os.path.join(work, "sentinel")) if f.endswith(".parquet")]
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _arrive(files, arriving)
    # The delay exceeds the latest arrival in the data, so no row is dropped.
    jobs.run_to_end(jobs.stream_url_views(spark, arriving, out, ck, delay="2 days"))
    _arrive(sentinel_file, arriving)
    jobs.run_to_end(jobs.stream_url_views(spark, arriving, out, ck, delay="2 days"))
    got = spark.read.parquet(out).where(F.col("url") != "./sentinel")
    assert spark_rows(got.select("url", "window_start", "window_end", "cnt")) == spark_rows(
        windows.url_views_per_window(spark, d))


def test_click_log_stream_splits_clicks_and_rejects(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-log-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    jobs.run_to_end(jobs.stream_click_log(spark, d, out, ck))
    got_clicks = spark.read.parquet(os.path.join(out, "clicks")).drop("batch_id")
    got_rejects = spark.read.parquet(os.path.join(out, "rejects")).drop("batch_id")
    assert spark_rows(got_clicks) == spark_rows(ingest.click_log_ingest(spark, d))
    assert spark_rows(got_rejects) == spark_rows(ingest.click_log_rejects(spark, d))


def test_rule_matches_stream_equals_batch(spark):
    d = sf_dir("sf0.001")
    actions = read_table(spark, d, "user_actions")
    work = tempfile.mkdtemp(prefix="eventide-rules-")
    arriving = os.path.join(work, "in")
    files = _split_into_files(spark, actions, arriving, 3, "ts")
    rules_table = os.path.join(work, "rules")
    jobs.run_to_end(stateful.stream_rules(spark, d, rules_table, os.path.join(work, "rck")))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for f in files:
        _arrive([f], arriving)
        jobs.run_to_end(stateful.stream_rule_matches(spark, arriving, rules_table, out, ck))
    got = spark.read.parquet(out).drop("batch_id")
    assert spark_rows(got) == spark_rows(rules.action_rule_matches(spark, d))


def test_event_time_followups_stream(spark):
    rows = [(1, "Marry", "./home", ms(1000), ms(1)), (2, "Jerry", "./home1", ms(11000), ms(2))]
    d = make_tables(spark, page_events=rows)
    work = tempfile.mkdtemp(prefix="eventide-timers-")
    src = os.path.join(d, "page_events.parquet")
    q = (stateful.event_time_followups_stream(jobs.stream_table(spark, src, "page_events"),
                                              watermark="0 seconds")
         .writeStream.format("memory").queryName("followups").outputMode("append")
         .option("checkpointLocation", os.path.join(work, "ck")).start())
    q.processAllAvailable()
    # A later click moves the watermark past both timers.
    late = spark.createDataFrame([(3, "Zed", "./x", ms(60000), ms(3))], SCHEMAS["page_events"])
    late.coalesce(1).write.mode("append").parquet(src)
    q.processAllAvailable()
    q.processAllAvailable()
    q.stop()
    got = sorted((r.kind, r.user_id, r.at_ms) for r in spark.sql(
        "SELECT kind, user_id, unix_millis(at) AS at_ms FROM followups").collect())
    assert ("timer", "Marry", 11000) in got and ("timer", "Jerry", 21000) in got
    assert sum(1 for k, *_ in got if k == "arrival") == 3


def test_late_labels_stream_side_output(spark):
    first = [(1, "u", "./a", ms(1000), ms(1)), (2, "u", "./a", ms(100000), ms(2))]
    d = make_tables(spark, page_events=first)
    src = os.path.join(d, "page_events.parquet")
    work = tempfile.mkdtemp(prefix="eventide-late-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    jobs.run_to_end(stateful.stream_url_views_with_lateness(spark, src, out, ck))
    later = spark.createDataFrame(
        [(3, "u", "./a", ms(95000), ms(3)), (4, "u", "./a", ms(5000), ms(4))],
        SCHEMAS["page_events"])
    later.coalesce(1).write.mode("append").parquet(src)
    jobs.run_to_end(stateful.stream_url_views_with_lateness(spark, src, out, ck))
    too_late = [r.event_id for r in spark.read.parquet(os.path.join(out, "too_late")).collect()]
    assert too_late == [4]
    counts = {(r.ws, r.cnt) for r in stateful.current_window_counts(spark, out)
              .select(F.unix_millis("window_start").alias("ws"), "cnt").collect()}
    assert counts == {(0, 1), (100000, 1), (90000, 1)}
