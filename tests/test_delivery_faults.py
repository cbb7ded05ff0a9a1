"""What must not get lost or repeated: tables stored as folders, streams that
take long, payment sides arriving far apart, and replays with other splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide import cli
from eventide.plans import ingest, payments
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs, more, stateful
from helpers import sf_dir, spark_rows
from tables import ms

FAR = 4_000_000_000_000


def test_folder_and_file_tables_stream_whole(spark, scratch_dir):
    source = read_table(spark, sf_dir("sf0.001"), "page_events")
    source.repartition(5).write.parquet(f"{scratch_dir}/page_events.parquet")
    assert jobs.page_event_ingest(spark, scratch_dir).count() == source.count()
    assert jobs.page_event_ingest(spark, sf_dir("sf0.001")).count() == source.count()


def test_unfinished_stream_raises(spark, scratch_dir):
    query = jobs.ingest_page_events(spark, sf_dir("sf0.001"), f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                    available_now=False)
    with pytest.raises(TimeoutError):
        jobs.run_to_end(query, timeout_s=1)
    assert not query.isActive


@pytest.mark.parametrize("first", ["app", "provider"])
def test_payment_sides_in_batches_of_their_own(spark, scratch_dir, first):
    rows = {"app_payments": [("far", "app", ms(1000)), ("near", "app", ms(1000)), ("near", "app", ms(3000))],
            "provider_payments": [("far", "app", None, ms(41_000)), ("far", "app", None, ms(42_000)),
                                  ("near", "app", None, ms(2000)), ("only", "app", None, ms(2000))]}
    end = {"app_payments": [("zz", "app", ms(FAR))], "provider_payments": [("zz", "app", None, ms(FAR))]}
    for name in rows:
        spark.createDataFrame(rows[name], SCHEMAS[name]).write.parquet(f"{scratch_dir}/all/{name}.parquet")
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch_dir}/in/{name}.parquet")

    def arrive(new):
        for name in new:
            spark.createDataFrame(new[name], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
                f"{scratch_dir}/in/{name}.parquet")
        jobs.run_to_end(more.stream_reconciliation(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"))

    for name in sorted(rows, reverse=first == "provider"):
        arrive({name: rows[name]})
        arrive({name: rows[name][:1]})  # a repeat
    for _ in range(2):  # moves both watermarks past every wait, then reports
        arrive(end)
    got = spark.read.parquet(f"{scratch_dir}/out").where("order_id <> 'zz'")
    assert spark_rows(got) == spark_rows(payments.payment_reconciliation(spark, f"{scratch_dir}/all"))


def stored(folder):
    return sorted(line for name in os.listdir(folder) for line in open(os.path.join(folder, name), encoding="utf-8"))


def test_log_views_stream_routes_every_line_and_resumes(spark, scratch_dir):
    lines = read_table(spark, sf_dir("sf0.001"), "click_lines")
    parts = lines.randomSplit([0.5, 0.5], seed=2)
    for part in [*parts, lines.limit(0)]:
        part.coalesce(2).write.mode("append").parquet(f"{scratch_dir}/in/click_lines.parquet")
        jobs.run_to_end(stateful.stream_log_url_views(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    rejects = spark.read.parquet(f"{scratch_dir}/out/rejects")
    assert spark_rows(rejects) == spark_rows(ingest.click_log_rejects(spark, sf_dir("sf0.001")))
    counted = stateful.current_window_counts(spark, f"{scratch_dir}/out").agg(F.sum("cnt")).first()[0]
    too_late = spark.read.parquet(f"{scratch_dir}/out/too_late").count()
    assert counted + too_late == ingest.click_log_ingest(spark, sf_dir("sf0.001")).count()


def test_grown_table_needs_a_new_label(spark, scratch_dir):
    """Loading a table that has grown since stores nothing under the old label."""
    visits = read_table(spark, sf_dir("sf0.001"), "site_visits")
    grown = visits.unionByName(visits.limit(7))
    for name, table in (("old", visits), ("new", grown)):
        table.write.parquet(f"{scratch_dir}/{name}/site_visits.parquet")
    load = ["load", "--output", f"{scratch_dir}/loads", "--label", "march"]
    cli.main([*load, "--input", f"{scratch_dir}/old"])
    before = stored(f"{scratch_dir}/loads")
    with pytest.raises(ValueError, match="new label"):
        cli.main([*load, "--input", f"{scratch_dir}/new"])
    assert stored(f"{scratch_dir}/loads") == before and len(before) == visits.count()
