"""Command-line entry point: run a query or a stream job on given folders.

    python -m eventide run top_urls_sliding_window --input IN --output OUT
    python -m eventide stream page_event_ingest --input IN --output OUT \\
        --checkpoint CK [--once]

``run`` executes a batch query over the tables in ``--input`` and writes
its result to ``--output`` as parquet (replacing an earlier result); routed
results (clicks per route, late-data labels) get one folder per route or
label, so too-late rows land in their own folder. ``word_count_files``
reads ``--input`` as text files, line by line.
``stream`` starts a Structured Streaming job reading arriving files below
``--input``; with ``--once`` it processes what has arrived and stops,
otherwise it runs until stopped. A restart with the same ``--checkpoint``
resumes after the last committed micro-batch. ``load`` reads the site-visit
table (from ``--input`` or from a warehouse given by ``--jdbc`` options),
appends the city code to user names and loads the rows as JSON in labelled
batches of at most three, with retries; here the target is a folder in a store
that all executors share, and a batch already stored under its label is not
stored again. ``insert`` adds parsed site-visit messages to a warehouse table
over JDBC, each named batch once. ``topic`` rewrites clicks from one Kafka
topic to another; it needs Spark's Kafka connector.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import (clicks, delivery, ingest, joins, journeys, lateness, payments, ranking,
                            rolling, rules, site_visits, timers, windows, words)
from eventide.session import build_session
from eventide.sinks import files
from eventide.sources import warehouse
from eventide.sources.tables import read_table
from eventide.streaming import jobs, more, stateful

BATCH: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "url_views_per_window": windows.url_views_per_window,
    "user_clicks_per_window": windows.user_clicks_per_window,
    "user_clicks_per_2s_window": windows.user_clicks_per_2s_window,
    "unique_visitors_per_window": windows.unique_visitors_per_window,
    "pv_per_visitor_sliding": windows.pv_per_visitor_sliding,
    "mean_event_time_per_user_window": windows.mean_event_time_per_user_window,
    "pv_uv_per_hour": windows.pv_uv_per_hour,
    "user_clicks_gapped_sliding": windows.user_clicks_gapped_sliding,
    "session_windows_per_user": windows.session_windows_per_user,
    "session_pv_per_user_day": windows.session_pv_per_user_day,
    "map_state_window_counts": windows.map_state_window_counts,
    "top_urls_sliding_window": ranking.top_urls_sliding_window,
    "top_urls_from_counts": ranking.top_urls_from_counts,
    "click_users": clicks.click_users,
    "home_page_clicks": clicks.home_page_clicks,
    "click_fields_to_rows": clicks.click_fields_to_rows,
    "user_click_marker": clicks.user_click_marker,
    "events_by_user_route": clicks.events_by_user_route,
    "url_lengths": clicks.url_lengths,
    "rebalance_events": clicks.rebalance_events,
    "site_visits_partitioned": clicks.site_visits_partitioned,
    "tagged_int_long_merge": clicks.tagged_int_long_merge,
    "clicks_per_user": rolling.clicks_per_user,
    "clicks_per_user_sql": rolling.clicks_per_user_sql,
    "url_select_one_user": rolling.url_select_one_user,
    "first_url_max_time_per_user": rolling.first_url_max_time_per_user,
    "latest_click_per_user": rolling.latest_click_per_user,
    "first_url_last_time_per_user": rolling.first_url_last_time_per_user,
    "running_clicks_per_user": rolling.running_clicks_per_user,
    "previous_click_per_user": rolling.previous_click_per_user,
    "recent_clicks_per_user": rolling.recent_clicks_per_user,
    "count_window_per_user": rolling.count_window_per_user,
    "changelog_clicks_per_user": rolling.changelog_clicks_per_user,
    "most_active_user_updates": rolling.most_active_user_updates,
    "click_log_ingest": ingest.click_log_ingest,
    "click_log_rejects": ingest.click_log_rejects,
    "topic_click_rewrite": ingest.topic_click_rewrite,
    "union_click_streams": ingest.union_click_streams,
    "union_watermark_trace": ingest.union_watermark_trace,
    "late_row_labels": lateness.late_row_labels,
    "url_views_late_data": lateness.url_views_late_data,
    "too_late_clicks": lateness.too_late_clicks,
    "late_window_firings": lateness.late_window_firings,
    "watermark_per_row": lateness.watermark_per_row,
    "log_url_views_late_data": lateness.log_url_views_late_data,
    "too_late_log_clicks": lateness.too_late_log_clicks,
    "window_join_clicks_purchases": joins.window_join_clicks_purchases,
    "interval_join_purchases_clicks": joins.interval_join_purchases_clicks,
    "window_cogroup_clicks_purchases": joins.window_cogroup_clicks_purchases,
    "payment_reconciliation": payments.payment_reconciliation,
    "reconciliation_daily_summary": payments.reconciliation_daily_summary,
    "reconciliation_delay_per_day": payments.reconciliation_delay_per_day,
    "action_rule_matches": rules.action_rule_matches,
    "rule_matches_per_rule_day": rules.rule_matches_per_rule_day,
    "event_time_followups": timers.event_time_followups,
    "processing_time_followups": timers.processing_time_followups,
    "periodic_pv_reports": timers.periodic_pv_reports,
    "word_count_batch": words.word_count_batch,
    "word_count_running": words.word_count_running,
    "word_count_files": words.word_count_files,
    "click_file_sink": delivery.click_file_sink,
    "buffered_sink_batches": delivery.buffered_sink_batches,
    "latest_url_upsert": delivery.latest_url_upsert,
    "wide_column_upsert": delivery.wide_column_upsert,
    "site_visit_json_load": site_visits.site_visit_json_load,
    "site_visit_json_rejects": site_visits.site_visit_json_rejects,
    "site_visit_enrich_load": site_visits.site_visit_enrich_load,
    "page_flow": journeys.page_flow,
    "purchase_journeys": journeys.purchase_journeys,
    "user_retention": journeys.user_retention,
    "order_payment_status": payments.order_payment_status,
    "watermark_delay_report": lateness.watermark_delay_report,
    "site_traffic_totals": site_visits.site_traffic_totals,
}

# Stream jobs: (spark, input, output, checkpoint, available_now) -> query.
STREAM = {
    "page_event_ingest": lambda s, i, o, c, once: jobs.ingest_page_events(s, i, o, c, once),
    "word_count_stream": lambda s, i, o, c, once: jobs.stream_word_counts(s, i, o, c, once),
    "word_count_text_stream": lambda s, i, o, c, once: jobs.stream_text_word_counts(
        s, i, o, c, once),
    "url_views_per_window": lambda s, i, o, c, once: jobs.stream_url_views(
        s, i, o, c, available_now=once),
    "click_log_ingest": lambda s, i, o, c, once: jobs.stream_click_log(s, i, o, c, once),
    "clicks_per_user_sql": lambda s, i, o, c, once: jobs.stream_sql_counts(
        s, i, o, c, available_now=once),
    "url_views_late_data": lambda s, i, o, c, once: stateful.stream_url_views_with_lateness(
        s, i, o, c, once),
    "log_url_views_late_data": lambda s, i, o, c, once: stateful.stream_log_url_views(
        s, i, o, c, once),
    "action_rule_matches": lambda s, i, o, c, once: _rules_job(s, i, o, c, once),
    "interval_join_purchases_clicks": lambda s, i, o, c, once: more.stream_interval_join(
        s, i, o, c, available_now=once),
    "payment_reconciliation": lambda s, i, o, c, once: more.stream_reconciliation(
        s, i, o, c, available_now=once),
    "map_state_window_counts": lambda s, i, o, c, once: more.stream_bucket_counts(
        s, i, o, c, once),
    "changelog_clicks_per_user": lambda s, i, o, c, once: more.stream_changelog(
        s, i, o, c, once),
    "click_file_sink": lambda s, i, o, c, once: more.stream_click_files(
        s, i, o, c, available_now=once),
    "buffered_sink_batches": lambda s, i, o, c, once: more.stream_buffered_clicks(
        s, i, c, lambda: files.FolderFlushWriter(o), available_now=once),
    "site_visit_json_load": lambda s, i, o, c, once: more.stream_visit_load(
        s, i, os.path.join(o, "rejects"), c,
        lambda: files.FolderLoader(os.path.join(o, "loads")), available_now=once),
    "unique_visitors_per_window": lambda s, i, o, c, once: jobs.append_to_parquet(
        more.unique_visitors_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "top_urls_sliding_window": lambda s, i, o, c, once: jobs.append_to_parquet(
        more.top_urls_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "session_windows_per_user": lambda s, i, o, c, once: jobs.append_to_parquet(
        more.sessions_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "running_clicks_per_user": lambda s, i, o, c, once: jobs.append_to_parquet(
        more.running_counts_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "periodic_pv_reports": lambda s, i, o, c, once: jobs.append_to_parquet(
        more.periodic_reports_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "union_click_streams": lambda s, i, o, c, once: more.stream_union_clicks(
        s, i, o, c, available_now=once),
    "most_active_user_updates": lambda s, i, o, c, once: more.stream_leader_updates(
        s, i, o, c, available_now=once),
    "count_window_per_user": lambda s, i, o, c, once: jobs.append_to_parquet(
        more.count_windows_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "event_time_followups": lambda s, i, o, c, once: jobs.append_to_parquet(
        stateful.event_time_followups_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "processing_time_followups": lambda s, i, o, c, once: jobs.append_to_parquet(
        stateful.processing_time_followups_stream(jobs.stream_table(s, i, "page_events")), o, c, once),
    "url_select_one_user": lambda s, i, o, c, once: jobs.stream_sql_select(
        s, i, o, c, "nova7", available_now=once),
}

# Stream jobs whose rows go to a store of the caller's.
UPSERTS = {
    "latest_url_upsert": more.stream_latest_urls,
    "wide_column_upsert": more.stream_url_cells,
}

# Queries written as one folder per value of a column, in one pass.
ROUTED = {"events_by_user_route": "route", "late_row_labels": "label"}


def _rules_job(spark, source, output, checkpoint, once):
    rules_table = os.path.join(output, "rules")
    first = stateful.stream_rules(spark, source, rules_table,
                                  os.path.join(checkpoint, "rules"), once)
    if once:
        jobs.run_to_end(first)
    return stateful.stream_rule_matches(spark, source, rules_table,
                                        os.path.join(output, "matches"),
                                        os.path.join(checkpoint, "matches"), once)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="mode", required=True)
    run = sub.add_parser("run", help="run a batch query")
    run.add_argument("query", choices=sorted(BATCH))
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    stream = sub.add_parser("stream", help="run a stream job")
    stream.add_argument("job", choices=sorted([*STREAM, *UPSERTS]))
    stream.add_argument("--input", required=True)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--store", metavar="MODULE:FUNCTION",
                        help="upserts: makes a store from --output (see eventide.sinks.upserts); a folder if not given")
    stream.add_argument("--jdbc", action="append", default=[], metavar="KEY=VALUE",
                        help="site_visit_json_load: insert into this warehouse table instead of a folder")
    stream.add_argument("--once", action="store_true",
                        help="process the files that have arrived, then stop")
    load = sub.add_parser("load", help="enrich site visits and load them as JSON batches")
    load.add_argument("--input", required=True,
                      help="folder of tables holding site_visits (ignored with --jdbc)")
    load.add_argument("--output", required=True, help="folder receiving labelled batches")
    load.add_argument("--label", default="site-visits", help="name of the load; new rows need a new one")
    load.add_argument("--jdbc", action="append", default=[], metavar="KEY=VALUE",
                      help="connection option of the warehouse table (url, dbtable, ...)")
    insert = sub.add_parser("insert", help="insert parsed site-visit messages into the warehouse table")
    insert.add_argument("--input", required=True, help="folder of tables holding visit_messages")
    insert.add_argument("--batch", required=True, help="name of the batch; a known one is not inserted again")
    insert.add_argument("--jdbc", action="append", default=[], metavar="KEY=VALUE", required=True,
                        help="connection option of the warehouse table (url, dbtable, ...)")
    topic = sub.add_parser("topic", help="rewrite the clicks of one Kafka topic into another")
    for name in ("servers", "source", "target", "checkpoint"):
        topic.add_argument(f"--{name}", required=True)
    topic.add_argument("--group", help="consumer group")
    args = parser.parse_args(argv)

    spark = build_session(f"eventide-{args.mode}")
    if args.mode == "load":
        if args.jdbc:
            options = dict(item.split("=", 1) for item in args.jdbc)
            visits = warehouse.scan(spark, warehouse.declare_table(spark, "site_visits_wh",
                                                                   options))
        else:
            visits = read_table(spark, args.input, "site_visits")
        more.load_enriched_visits(visits, lambda: files.FolderLoader(args.output), args.label,
                                  files.LoadLog(args.output.rstrip("/") + ".log"))
        return
    if args.mode == "insert":
        options = dict(item.split("=", 1) for item in args.jdbc)
        warehouse.insert_batch(spark, site_visits.site_visit_json_load(spark, args.input), args.batch, options)
        return
    if args.mode == "topic":
        more.kafka_rewrite_job(spark, args.servers, args.source, args.target, args.checkpoint,
                               args.group).awaitTermination()
        return
    if args.mode == "run":
        writer = BATCH[args.query](spark, args.input).write.mode("overwrite")
        if args.query in ROUTED:
            writer = writer.partitionBy(ROUTED[args.query])
        writer.parquet(args.output)
        return
    if args.store and args.job not in UPSERTS:
        parser.error("--store is for " + " and ".join(UPSERTS))
    if args.jdbc and args.job != "site_visit_json_load":
        parser.error("--jdbc is for site_visit_json_load")
    if args.job in UPSERTS:
        query = UPSERTS[args.job](spark, args.input, args.output, args.checkpoint,
                                  args.store or more.FOLDER_STORE, args.once)
    elif args.jdbc:
        query = more.stream_visit_insert(spark, args.input, os.path.join(args.output, "rejects"), args.checkpoint,
                                         dict(item.split("=", 1) for item in args.jdbc), args.once)
    else:
        query = STREAM[args.job](spark, args.input, args.output, args.checkpoint, args.once)
    if args.once:
        jobs.run_to_end(query)
    else:
        spark.streams.awaitAnyTermination()  # some jobs run two queries; the failure of either ends the job


if __name__ == "__main__":
    main()
