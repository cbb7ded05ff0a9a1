"""Late-data jobs on streams label every row as the batch queries do, wherever
the stream is cut into micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import ingest, lateness
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs, stateful
from helpers import sf_dir, spark_rows
from tables import ms

JOBS = {
    "page_events": (stateful.stream_url_views_with_lateness, ["arrival_ts", "event_id"],
                    lateness.url_views_late_data, lateness.too_late_clicks),
    "click_lines": (stateful.stream_log_url_views, ["received", "line_id"],
                    lateness.log_url_views_late_data, lateness.too_late_log_clicks),
}


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("name", JOBS)
def test_stream_equals_batch_for_any_split(spark, scratch_dir, name, parts):
    stream, order, counts, too_late = JOBS[name]
    data = sf_dir("sf0.01")
    rows = read_table(spark, data, name).withColumn("_part", F.ntile(parts).over(
        Window.orderBy(*order))).cache()
    for part in range(1, parts + 1):
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/in/{name}.parquet")
        jobs.run_to_end(stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    found = stateful.current_window_counts(spark, f"{scratch_dir}/out")
    assert spark_rows(found.select("url", "window_start", "window_end", "cnt")) == spark_rows(counts(spark, data))
    expected = too_late(spark, data)
    assert expected.count() > 50
    side = spark.read.parquet(f"{scratch_dir}/out/too_late").select(expected.columns)
    assert spark_rows(side) == spark_rows(expected)
    if name == "click_lines":
        rejects = spark.read.parquet(f"{scratch_dir}/out/rejects")
        assert spark_rows(rejects) == spark_rows(ingest.click_log_rejects(spark, data))


def test_watermark_moves_inside_a_micro_batch(spark, scratch_dir):
    """Worked by hand: the watermark is 2 s behind the greatest time so far."""
    rows = [(1, "u", "./a", ms(5_000), ms(1)),     # first row: on time
            (2, "u", "./a", ms(12_000), ms(2)),    # on time; the watermark is now 10 s
            (3, "u", "./a", ms(9_999), ms(3)),     # its window has just ended: late
            (4, "u", "./b", ms(71_999), ms(4)),    # watermark 69.999 s
            (5, "u", "./a", ms(1), ms(5)),         # 59.999 s after the end: late
            (6, "u", None, ms(72_000), ms(6)),     # no URL, but moves the watermark to 70 s
            (7, "u", "./a", ms(2), ms(7))]         # 60 s after the end: too late
    spark.createDataFrame(rows, SCHEMAS["page_events"]).coalesce(1).write.parquet(f"{scratch_dir}/page_events.parquet")
    jobs.run_to_end(stateful.stream_url_views_with_lateness(
        spark, scratch_dir, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    counts = stateful.current_window_counts(spark, f"{scratch_dir}/out").select(
        "url", F.unix_millis("window_start"), "cnt").collect()
    assert sorted(map(tuple, counts)) == [("./a", 0, 3), ("./a", 10_000, 1), ("./b", 70_000, 1)]
    assert [r["event_id"] for r in spark.read.parquet(f"{scratch_dir}/out/too_late").collect()] == [7]
