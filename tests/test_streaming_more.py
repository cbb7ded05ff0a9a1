"""Stream forms of joins, reconciliation, keyed state and sink jobs agree
with the batch queries."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from eventide.plans import delivery, joins, payments, rolling, timers, windows
from eventide.sinks import files
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs, more
from helpers import sf_dir, spark_rows
from tables import clicks, make_tables, ms

FAR = 4_000_000_000_000


def _parts(spark, table, parts, order_col):
    staged = os.path.join(tempfile.mkdtemp(prefix="eventide-parts-"), "p")
    table.repartitionByRange(parts, order_col).write.parquet(staged)
    return [os.path.join(staged, f) for f in sorted(os.listdir(staged)) if f.endswith(".parquet")]


def _arrive(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def _memory(df, name, checkpoint, mode="append"):
    return (df.writeStream.format("memory").queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).start())


def test_interval_join_stream_equals_batch(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-ij-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    jobs.run_to_end(more.stream_interval_join(spark, d, out, ck, delay="2 days"))
    got = spark.read.parquet(out)
    assert spark_rows(got) == spark_rows(joins.interval_join_purchases_clicks(spark, d))


def test_reconciliation_stream_reports_unmatched_after_wait(spark):
    app = [("order1", "app", ms(1000)), ("order2", "app", ms(2000)),
           ("order4", "app", ms(2000)), ("order5", "app", ms(1000))]
    prov = [("order1", "app", "success", ms(3000)), ("order2", "app", "success", ms(4000)),
            ("order3", "app", "success", ms(4000)), ("order5", "app", "fail", ms(9000))]
    d = make_tables(spark, app_payments=app, provider_payments=prov)
    expected = spark_rows(payments.payment_reconciliation(spark, d))
    src = tempfile.mkdtemp(prefix="eventide-rec-src-")
    for name in ("app_payments", "provider_payments"):
        _arrive([os.path.join(d, f"{name}.parquet", f)
                 for f in os.listdir(os.path.join(d, f"{name}.parquet"))
                 if f.endswith(".parquet")], os.path.join(src, name))
    work = tempfile.mkdtemp(prefix="eventide-rec-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")

    def run():
        jobs.run_to_end(_reconcile(spark, src, out, ck))

    run()
    # Far-future records move both watermarks past every wait.
    late_app = spark.createDataFrame([("zz", "app", ms(FAR))], SCHEMAS["app_payments"])
    late_prov = spark.createDataFrame([("zz", "app", "success", ms(FAR))],
                                      SCHEMAS["provider_payments"])
    late_app.coalesce(1).write.mode("append").parquet(os.path.join(src, "app_payments"))
    late_prov.coalesce(1).write.mode("append").parquet(os.path.join(src, "provider_payments"))
    run()
    run()
    got = spark.read.parquet(out).where("order_id <> 'zz'")
    assert spark_rows(got) == expected


def _reconcile(spark, src, out, ck):
    app = (spark.readStream.schema(SCHEMAS["app_payments"])
           .parquet(os.path.join(src, "app_payments")))
    prov = (spark.readStream.schema(SCHEMAS["provider_payments"])
            .parquet(os.path.join(src, "provider_payments")))
    return more.reconcile_streams(app, prov, out, ck, delay="1 day", available_now=True)


def test_periodic_reports_stream(spark):
    rows = clicks([("u", "./a", t) for t in (1000, 5000, 11000, 12000, 40000)])
    d = make_tables(spark, page_events=rows)
    src = os.path.join(d, "page_events.parquet")
    ck = os.path.join(tempfile.mkdtemp(prefix="eventide-ppv-"), "ck")
    q = _memory(more.periodic_reports_stream(jobs.stream_table(spark, src, "page_events"),
                                             watermark="1 second"), "ppv", ck)
    q.processAllAvailable()
    spark.createDataFrame([(9, "z", "./z", ms(FAR), ms(FAR))], SCHEMAS["page_events"]) \
        .coalesce(1).write.mode("append").parquet(src)
    q.processAllAvailable()
    q.processAllAvailable()
    q.stop()
    got = sorted((r.user_id, r.f, r.pv) for r in spark.sql(
        "SELECT user_id, unix_millis(fire_ts) AS f, pv FROM ppv WHERE user_id = 'u'").collect())
    batch = sorted((r.user_id, r.f, r.pv) for r in timers.periodic_pv_reports(spark, d)
                   .where("user_id = 'u'")
                   .select("user_id", F.unix_millis("fire_ts").alias("f"), "pv").collect())
    assert got == batch == [("u", 11000, 3), ("u", 22000, 4), ("u", 50000, 5)]


def test_recent_and_changelog_streams_equal_batch(spark):
    d = sf_dir("sf0.001")
    table = read_table(spark, d, "page_events")
    work = tempfile.mkdtemp(prefix="eventide-keyed-")
    arriving = os.path.join(work, "in")
    files_in_order = _parts(spark, table, 3, "arrival_ts")
    q1 = _memory(more.recent_clicks_stream(_stream_folder(spark, arriving)), "recent",
                 os.path.join(work, "ck1"), mode="update")
    q2 = _memory(more.changelog_stream(_stream_folder(spark, arriving)), "changes",
                 os.path.join(work, "ck2"))
    for f in files_in_order:
        _arrive([f], arriving)
        q1.processAllAvailable()
        q2.processAllAvailable()
    q1.stop()
    q2.stop()
    latest = spark.sql("SELECT user_id, max_by(recent, total) AS recent, max(total) AS total "
                       "FROM recent GROUP BY user_id")
    assert spark_rows(latest) == spark_rows(rolling.recent_clicks_per_user(spark, d))
    assert spark_rows(spark.table("changes")) == spark_rows(
        rolling.changelog_clicks_per_user(spark, d))


def _stream_folder(spark, folder):
    os.makedirs(folder, exist_ok=True)
    return spark.readStream.schema(SCHEMAS["page_events"]).option(
        "maxFilesPerTrigger", 1).parquet(folder)


def test_bucket_counts_stream_equals_batch(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-buckets-")
    arriving = os.path.join(work, "in")
    _arrive(_parts(spark, read_table(spark, d, "page_events"), 2, "arrival_ts"), arriving)
    q = _memory(more.bucket_counts_stream(_stream_folder(spark, arriving), watermark="2 days"),
                "buckets", os.path.join(work, "ck"))
    q.processAllAvailable()
    spark.createDataFrame([(9, "z", "./z", ms(FAR), ms(FAR))], SCHEMAS["page_events"]) \
        .coalesce(1).write.parquet(os.path.join(work, "s"))
    _arrive([os.path.join(work, "s", f) for f in os.listdir(os.path.join(work, "s"))
             if f.endswith(".parquet")], arriving)
    q.processAllAvailable()
    q.processAllAvailable()
    q.stop()
    got = spark.table("buckets").where("user_id <> 'z'")
    assert spark_rows(got) == spark_rows(windows.map_state_window_counts(spark, d))


def test_click_file_and_buffer_streams(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-sinkjobs-")
    out = os.path.join(work, "lines")
    jobs.run_to_end(more.stream_click_files(spark, d, out, os.path.join(work, "ck1"),
                                            available_now=True))
    back = Counter(r.value for r in spark.read.text(out).collect())
    assert back == Counter(r.line for r in delivery.click_file_sink(spark, d).collect())
    flushes = os.path.join(work, "flushes")
    jobs.run_to_end(more.stream_buffered_clicks(spark, d, os.path.join(work, "ck2"),
                                                lambda: files.FolderFlushWriter(flushes)))
    got = Counter()
    for f in os.listdir(flushes):
        with open(os.path.join(flushes, f), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) <= 10
        got.update(json.loads(x)["event_id"] for x in lines)
    assert got == Counter(r.event_id for r in read_table(spark, d, "page_events").collect())


def test_kafka_rewrite_transform(spark):
    # Made-up topic records: one valid click line and one malformed line.
    recs = spark.createDataFrame(
        [(b"mikey, ./product?id=1000, 10000", 0, 5), (b"bad line", 0, 6)],
        "value binary, partition int, offset long")
    got = [r.value for r in more.kafka_click_rewrite(recs).collect()]
    assert got == ["Event{user='mikeykafka', url='./product?id=1000kafka', "
                   "timestamp=1970-01-01 00:00:10.0}"]


def _with_sentinel(spark, d, work):
    """The page_events files of ``d`` plus a far-future row, in one folder."""
    arriving = os.path.join(work, "in")
    _arrive(_parts(spark, read_table(spark, d, "page_events"), 2, "arrival_ts"), arriving)
    s = os.path.join(work, "s")
    spark.createDataFrame([(9, "zz", "./zz", ms(FAR), ms(FAR))], SCHEMAS["page_events"]) \
        .coalesce(1).write.parquet(s)
    return arriving, [os.path.join(s, f) for f in os.listdir(s) if f.endswith(".parquet")]


def _drain(spark, frame_fn, name, work, sentinel, arriving):
    q = _memory(frame_fn(_stream_folder(spark, arriving)), name, os.path.join(work, name))
    q.processAllAvailable()
    _arrive(sentinel, arriving)
    q.processAllAvailable()
    q.processAllAvailable()
    q.stop()
    return spark.table(name)


def test_chained_window_streams_equal_batch(spark):
    from eventide.plans import ranking
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-chain-")
    arriving, sentinel = _with_sentinel(spark, d, work)
    uv = _drain(spark, lambda s: more.unique_visitors_stream(s, delay="2 days"), "uvs", work,
                sentinel, arriving)
    far = F.col("window_start") < F.timestamp_millis(F.lit(FAR - 60_000))
    assert spark_rows(uv.where(far)) == spark_rows(windows.unique_visitors_per_window(spark, d))
    work2 = tempfile.mkdtemp(prefix="eventide-chain2-")
    arriving2, sentinel2 = _with_sentinel(spark, d, work2)
    top = _drain(spark, lambda s: more.top_urls_stream(s, 3, delay="2 days"), "tops", work2,
                 sentinel2, arriving2)
    assert spark_rows(top.where(far)) == spark_rows(ranking.top_urls_sliding_window(spark, d))


def test_session_stream_equals_batch(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-sess-")
    arriving, sentinel = _with_sentinel(spark, d, work)
    got = _drain(spark, lambda s: more.sessions_stream(s, delay="2 days"), "sess", work,
                 sentinel, arriving).where("user_id <> 'zz'")
    assert spark_rows(got) == spark_rows(windows.session_windows_per_user(spark, d))


def test_union_stream_and_watermark_trace(spark):
    from eventide.plans import ingest
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-union-")
    out = os.path.join(work, "out")
    jobs.run_to_end(more.stream_union_clicks(spark, d, out, os.path.join(work, "ck")))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(ingest.union_click_streams(spark, d))
    merged = more.union_click_stream(jobs.stream_table(spark, d, "page_events"),
                                     jobs.stream_table(spark, d, "click_lines"))
    q = _memory(more.watermark_trace_stream(merged), "trace", os.path.join(work, "ck2"))
    q.processAllAvailable()
    q.stop()
    trace = spark.table("trace")
    assert trace.count() == ingest.union_click_streams(spark, d).count()


def test_running_counts_stream_equals_batch(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-running-")
    arriving = os.path.join(work, "in")
    parts = _parts(spark, read_table(spark, d, "page_events"), 3, "arrival_ts")
    q = _memory(more.running_counts_stream(_stream_folder(spark, arriving)), "running",
                os.path.join(work, "ck"))
    for p in parts:
        _arrive([p], arriving)
        q.processAllAvailable()
    q.stop()
    assert spark_rows(spark.table("running")) == spark_rows(
        rolling.running_clicks_per_user(spark, d))


def test_leader_stream_ends_with_final_leader(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-leader-")
    arriving = os.path.join(work, "in")
    _arrive(_parts(spark, read_table(spark, d, "page_events"), 3, "arrival_ts"), arriving)
    table = os.path.join(work, "leader")
    jobs.run_to_end(more.stream_leader_updates(spark, arriving, table, os.path.join(work, "ck")))
    last = spark.read.parquet(table).orderBy(F.col("batch_id").desc()).first()
    final = rolling.most_active_user_updates(spark, d).orderBy(F.col("pos").desc()).first()
    assert last["cnt"] == final["cnt"]


def test_processing_time_followups_fire_on_the_clock(spark):
    import time
    from eventide.streaming import stateful
    d = make_tables(spark, page_events=clicks([("u", "./a", 1000), ("v", "./b", 2000)]))
    src = os.path.join(d, "page_events.parquet")
    work = tempfile.mkdtemp(prefix="eventide-pt-")
    q = (stateful.processing_time_followups_stream(jobs.stream_table(spark, src, "page_events"),
                                                   delay_s=1)
         .writeStream.format("memory").queryName("pt").outputMode("append")
         .option("checkpointLocation", os.path.join(work, "ck"))
         .trigger(processingTime="500 milliseconds").start())
    deadline = time.time() + 60
    while time.time() < deadline and spark.table("pt").count() < 2:
        time.sleep(0.5)
    q.stop()
    got = spark.table("pt").collect()
    assert sorted(r.event_id for r in got) == [1, 2]
    assert all(r.fired_at >= r.due for r in got)


def test_count_window_and_selection_streams(spark):
    d = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="eventide-countwin-")
    arriving = os.path.join(work, "in")
    parts = _parts(spark, read_table(spark, d, "page_events"), 3, "arrival_ts")
    q = _memory(more.count_windows_stream(_stream_folder(spark, arriving)), "countwin",
                os.path.join(work, "ck"))
    for p in parts:
        _arrive([p], arriving)
        q.processAllAvailable()
    q.stop()
    assert spark_rows(spark.table("countwin")) == spark_rows(
        rolling.count_window_per_user(spark, d))
    out = os.path.join(work, "sel")
    jobs.run_to_end(jobs.stream_sql_select(spark, d, out, os.path.join(work, "ck2"), "nova7"))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(
        rolling.url_select_one_user(spark, d))


def test_reconciliation_stream_equals_batch_with_repeats(spark):
    d = sf_dir("sf0.001")
    src = tempfile.mkdtemp(prefix="eventide-rec-full-")
    for name in ("app_payments", "provider_payments"):
        parts = _parts(spark, read_table(spark, d, name), 2, "ts")
        _arrive(parts, os.path.join(src, name))
    work = tempfile.mkdtemp(prefix="eventide-rec-full-out-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    jobs.run_to_end(_reconcile(spark, src, out, ck))
    spark.createDataFrame([("zz", "app", ms(FAR))], SCHEMAS["app_payments"]) \
        .coalesce(1).write.mode("append").parquet(os.path.join(src, "app_payments"))
    spark.createDataFrame([("zz", "app", "success", ms(FAR))], SCHEMAS["provider_payments"]) \
        .coalesce(1).write.mode("append").parquet(os.path.join(src, "provider_payments"))
    jobs.run_to_end(_reconcile(spark, src, out, ck))
    jobs.run_to_end(_reconcile(spark, src, out, ck))
    got = spark.read.parquet(out).where("order_id <> 'zz'")
    assert spark_rows(got) == spark_rows(payments.payment_reconciliation(spark, d))


def test_reconciliation_stream_ignores_repeats_after_report(spark):
    src = tempfile.mkdtemp(prefix="eventide-rec-rep-")
    work = tempfile.mkdtemp(prefix="eventide-rec-rep-out-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")

    def arrive(app_rows, provider_rows):
        if app_rows:
            spark.createDataFrame(app_rows, SCHEMAS["app_payments"]).coalesce(1) \
                .write.mode("append").parquet(os.path.join(src, "app_payments"))
        if provider_rows:
            spark.createDataFrame(provider_rows, SCHEMAS["provider_payments"]).coalesce(1) \
                .write.mode("append").parquet(os.path.join(src, "provider_payments"))
        app = spark.readStream.schema(SCHEMAS["app_payments"]).parquet(
            os.path.join(src, "app_payments"))
        prov = spark.readStream.schema(SCHEMAS["provider_payments"]).parquet(
            os.path.join(src, "provider_payments"))
        jobs.run_to_end(more.reconcile_streams(app, prov, out, ck, delay="1 second"))

    arrive([("o1", "app", ms(1000)), ("o2", "app", ms(10000))],
           [("o1", "app", "success", ms(2000)), ("o2", "app", "success", ms(10000))])
    # The next batch reports o1: its wait ended before the watermark.
    arrive([("o3", "app", ms(10500))], [("o3", "app", "success", ms(10500))])
    # A client retry of o1 after its report, still ahead of the watermark.
    arrive([("o1", "app", ms(9800))], [])
    arrive([("zz", "app", ms(FAR))], [("zz", "app", "success", ms(FAR))])
    arrive([], [])
    labels = sorted((r.order_id, r.label) for r in spark.read.parquet(out).collect()
                    if r.order_id != "zz")
    assert labels == [("o1", "matched"), ("o2", "matched"), ("o3", "matched")]


def test_stateful_streams_ignore_session_time_zone(spark):
    rows = clicks([("u", "./a", t) for t in (1000, 5000, 11000, 12000, 40000)])
    d = make_tables(spark, page_events=rows)
    src = os.path.join(d, "page_events.parquet")
    ck = os.path.join(tempfile.mkdtemp(prefix="eventide-tz-"), "ck")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        q = _memory(more.periodic_reports_stream(jobs.stream_table(spark, src, "page_events"),
                                                 watermark="1 second"), "ppv_tz", ck)
        q.processAllAvailable()
        spark.createDataFrame([(9, "z", "./z", ms(FAR), ms(FAR))], SCHEMAS["page_events"]) \
            .coalesce(1).write.mode("append").parquet(src)
        q.processAllAvailable()
        q.processAllAvailable()
        q.stop()
        got = sorted((r.f, r.pv) for r in spark.sql(
            "SELECT unix_millis(fire_ts) AS f, pv FROM ppv_tz WHERE user_id = 'u'").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(11000, 3), (22000, 4), (50000, 5)]
