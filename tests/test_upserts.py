"""Upserts from streams: stores end as the batch queries say, a replayed
micro-batch changes nothing, and a failed one leaves no trace."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide import cli
from eventide.plans import delivery
from eventide.sinks.files import FolderStore
from eventide.sources.tables import read_table
from eventide.streaming import jobs, more
from helpers import sf_dir


def failing_store(target: str) -> FolderStore:
    """A store made up for the test: one task breaks until a file is there."""
    class Broken(FolderStore):
        def stage(self, rows):
            rows = list(rows)
            if rows and not os.path.exists(f"{self.folder}.mended"):
                raise ConnectionError("made-up failure for the test")
            return super().stage(rows)
    return Broken(target)


def arrive(spark, folder: str, part: int) -> None:
    clicks = read_table(spark, sf_dir("sf0.001"), "page_events")
    clicks.where(F.col("event_id") % 3 == part).coalesce(1).write.mode("append").parquet(f"{folder}/page_events.parquet")


@pytest.mark.parametrize("job,query", [(more.stream_latest_urls, delivery.latest_url_upsert),
                                       (more.stream_url_cells, delivery.wide_column_upsert)])
def test_store_ends_as_the_batch_query(spark, scratch_dir, job, query):
    for part in range(3):
        arrive(spark, f"{scratch_dir}/in", part)
        jobs.run_to_end(job(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    store = FolderStore(f"{scratch_dir}/out")
    expected = sorted(map(list, query(spark, sf_dir("sf0.001")).collect()))
    held = {tuple(row[:2]) if len(row) == 3 else tuple(row[:3]): row for row in store.rows()}
    assert sorted(held.values()) == expected
    # Batch 1 is delivered again, as after a crash before Spark noted its end.
    before = list(store.rows())
    store.publish(1, [store.stage([("Events", "nobody", "./nowhere")])])
    assert list(store.rows()) == before


def test_failed_batch_leaves_no_trace(spark, scratch_dir):
    arrive(spark, f"{scratch_dir}/in", 0)
    args = spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", "test_upserts:failing_store"
    with pytest.raises(Exception, match="made-up failure"):
        jobs.run_to_end(more.stream_latest_urls(*args))
    store = FolderStore(f"{scratch_dir}/out")
    assert list(store.rows()) == []
    open(f"{scratch_dir}/out.mended", "w").close()
    jobs.run_to_end(more.stream_latest_urls(*args))
    users = [row[1] for row in store.rows()]
    clicks = read_table(spark, f"{scratch_dir}/in", "page_events").where("url IS NOT NULL")
    assert len(users) == len(set(users)) == clicks.agg(F.count_distinct("user_id")).first()[0]


def test_command_line_takes_a_store(spark, scratch_dir):
    for job, query in (("latest_url_upsert", delivery.latest_url_upsert), ("wide_column_upsert", delivery.wide_column_upsert)):
        cli.main(["stream", job, "--input", sf_dir("sf0.001"), "--output", f"{scratch_dir}/{job}", "--checkpoint",
                  f"{scratch_dir}/{job}-ck", "--once", "--store", "eventide.sinks.files:FolderStore"])
        assert sorted(FolderStore(f"{scratch_dir}/{job}").rows()) == sorted(map(list, query(spark, sf_dir("sf0.001")).collect()))
