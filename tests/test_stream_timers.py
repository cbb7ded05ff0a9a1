"""Follow-up timers on streams survive restarts and give the batch rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import timers
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs, stateful
from helpers import sf_dir, spark_rows
from tables import ms

FAR = 4_000_000_000_000


def test_event_time_followups_equal_batch_after_restarts(spark, scratch_dir):
    data = sf_dir("odd")
    clicks = read_table(spark, data, "page_events")
    # Two rows far ahead move the watermark past all timers; their own are left out.
    end = spark.createDataFrame([(-1, "end", "./", ms(FAR), ms(FAR))], SCHEMAS["page_events"])
    for part in (clicks.where("event_id % 2 = 0"), clicks.where("event_id % 2 = 1"), end, end):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/page_events.parquet")
        # Each turn is a new query that finds the timers of the one before.
        followups = stateful.event_time_followups_stream(
            jobs.stream_table(spark, f"{scratch_dir}/in", "page_events"), watermark="40 days")
        jobs.run_to_end(jobs.append_to_parquet(followups, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    found = spark.read.parquet(f"{scratch_dir}/out").where(F.col("user_id") != "end")
    assert spark_rows(found) == spark_rows(timers.event_time_followups(spark, data))
