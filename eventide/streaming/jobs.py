"""Structured Streaming jobs over arriving table files.

Every job reads its input incrementally with a declared schema, keeps its
progress (and any aggregation state) in a checkpoint folder, and writes in
a way that a restart from the checkpoint neither loses nor repeats output:

- append-only results go to the file sink, which commits each micro-batch
  in its metadata log exactly once;
- changing results (running counts) and split outputs go through
  ``foreachBatch``, writing each micro-batch to a folder named by its batch
  id in overwrite mode, so a replayed batch replaces its own output.

``run_to_end`` drives a query started with ``availableNow`` to completion.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import line_words
from eventide.plans.words import WORD_COUNT_BATCH_SQL, document_words
from eventide.session import checkpoint_path
from eventide.sources import clicklog
from eventide.sources.tables import SCHEMAS


# Clicks arrive up to hours late. Rows behind the watermark are lost to joins
# and closed windows, so streams wait this long unless told otherwise.
LATEST_ARRIVAL = "1 day"


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table with its declared schema.

    ``source`` is either a folder holding the table as ``<name>.parquet``
    (one file, or a folder of part files) next to other tables, or a folder
    whose parquet files all belong to the table. New files are picked up as
    they arrive.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = source.rstrip("/") + f"/{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return reader.parquet(source)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query, without a limit unless one is
    given; raise its error if it failed. A query that outlives the limit is
    stopped and raises too, since its output is incomplete."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream did not end within {timeout_s} s; its output is incomplete")
    if query.exception() is not None:
        raise query.exception()


def run_folder(spark: SparkSession, job: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one run, below the shared
    checkpoint folder."""
    base = checkpoint_path(spark, "runs", f"{job}-{uuid.uuid4().hex}")
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def start_query(writer, checkpoint: str, available_now: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


def batch_names(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Names for the micro-batches of the stream with this checkpoint. They hold
    the id that Spark gives a stream on its first start, so they stay the same
    after a restart and no other stream has them."""
    def name(batch_id: int) -> str:
        held = spark.read.text(os.path.join(checkpoint, "metadata")).first()["value"]
        return f"{json.loads(held)['id'].replace('-', '')}-{batch_id}"
    return name


def per_batch_folder(output: str, partition_cols: tuple[str, ...] = ()):
    """A ``foreachBatch`` writer: each micro-batch overwrites the folder of
    its own batch id, so replaying a batch replaces, never duplicates."""
    def run(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(os.path.join(output, f"batch_id={batch_id}"))
    return run


def append_to_parquet(frame: DataFrame, output: str, checkpoint: str,
                      available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Start an append-mode stream of ``frame`` into a parquet folder."""
    writer = frame.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_query(writer, checkpoint, available_now, interval)


# Click table ingest -----------------------------------------------------------

def ingest_page_events(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                       available_now: bool = True, interval: str = "10 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every delivered click, unchanged, to a parquet click table."""
    clicks = stream_table(spark, source_dir, "page_events", max_files_per_trigger)
    writer = (clicks.writeStream.format("parquet").option("path", output)
                    .outputMode("append"))
    return start_query(writer, checkpoint, available_now, interval)


def page_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the click ingest over all arrived files and read the click table."""
    output, checkpoint = run_folder(spark, "page-event-ingest")
    run_to_end(ingest_page_events(spark, data_dir, output, checkpoint))
    return spark.read.schema(SCHEMAS["page_events"]).parquet(output)


# Word counts --------------------------------------------------------------------

def stream_word_counts(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                       available_now: bool = True, interval: str = "10 seconds",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running word counts; each micro-batch writes the counts it changed."""
    docs = stream_table(spark, source_dir, "documents", max_files_per_trigger)
    counts = document_words(docs.select("doc_id", "text")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch_folder(output))
    return start_query(writer, checkpoint, available_now, interval)


def stream_text_word_counts(spark: SparkSession, text_dir: str, output: str,
                            checkpoint: str, available_now: bool = True,
                            interval: str = "10 seconds",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running word counts over text files arriving in ``text_dir``, read
    line by line; each micro-batch writes the counts it changed."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(text_dir)
    counts = (lines.select(F.explode(line_words(F.col("value"))).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))
    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch_folder(output))
    return start_query(writer, checkpoint, available_now, interval)


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current count per word from the change folders (counts only grow)."""
    changes = spark.read.parquet(output)
    return changes.groupBy("word").agg(F.max("cnt").alias("cnt"))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count over all arrived documents and return
    the final counts."""
    output, checkpoint = run_folder(spark, "word-count-stream")
    run_to_end(stream_word_counts(spark, data_dir, output, checkpoint))
    return latest_counts(spark, output)


# Windowed URL views ---------------------------------------------------------------

def stream_url_views(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                     delay: str = LATEST_ARRIVAL, available_now: bool = True,
                     interval: str = "10 seconds") -> StreamingQuery:
    """Views per URL and 10 s window, one row per window once the
    watermark (greatest event time minus ``delay``) passes its end.

    Rows behind the watermark are dropped, so the delay trades latency for
    completeness: it must exceed the latest arrival for the output to count
    every row (clicks arrive up to hours late); the late-data job
    (``stateful.stream_url_views_with_lateness``) is the low-latency form."""
    clicks = (stream_table(spark, source_dir, "page_events")
              .where(F.col("url").isNotNull())
              .withWatermark("ts", delay))
    counts = (clicks.groupBy(F.window("ts", "10 seconds"), "url")
                    .agg(F.count(F.lit(1)).alias("cnt"))
                    .select("url", F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"), "cnt"))
    writer = counts.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_query(writer, checkpoint, available_now, interval)


# Click log ingest with quarantine -------------------------------------------------

def stream_click_log(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                     available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Parse arriving log lines; each micro-batch writes its typed clicks to
    ``output/clicks`` and its rejected lines to ``output/rejects``."""
    lines = stream_table(spark, source_dir, "click_lines")

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = clicklog.parse_click_lines(batch).persist()
        try:
            (clicklog.accepted_clicks(parsed).write.mode("overwrite")
             .parquet(os.path.join(output, "clicks", f"batch_id={batch_id}")))
            (clicklog.rejected_lines(parsed).write.mode("overwrite")
             .parquet(os.path.join(output, "rejects", f"batch_id={batch_id}")))
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(split)
    return start_query(writer, checkpoint, available_now, interval)


# Continuous SQL over the click stream ---


def stream_sql_select(spark: SparkSession, source: str, output: str, checkpoint: str,
                      user: str, view: str = "clicks", available_now: bool = True,
                      interval: str = "10 seconds") -> StreamingQuery:
    """``SELECT url, user, ... WHERE user = :user`` over the streaming click
    view, appended (a selection never retracts a row)."""
    stream_table(spark, source, "page_events").createOrReplaceTempView(view)
    rows = spark.sql(f"SELECT url, user_id, event_id FROM {view} WHERE user_id = :user",
                     args={"user": user})
    return append_to_parquet(rows, output, checkpoint, available_now, interval)


# Continuous counts over the click stream ----------------------------------------------

def stream_sql_counts(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                      view: str = "clicks", available_now: bool = True,
                      interval: str = "10 seconds") -> StreamingQuery:
    """``SELECT user, COUNT(url) ... GROUP BY user`` kept up to date in
    update mode; each micro-batch writes the counts it changed."""
    stream_table(spark, source_dir, "page_events").createOrReplaceTempView(view)
    counts = spark.sql(f"SELECT user_id, count(url) AS cnt FROM {view} GROUP BY user_id")
    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch_folder(output))
    return start_query(writer, checkpoint, available_now, interval)



PAGE_EVENT_INGEST_SQL = "SELECT event_id, user_id, url, ts, arrival_ts FROM page_events"

# The final counts of the stream equal the batch word count.
WORD_COUNT_STREAM_SQL = WORD_COUNT_BATCH_SQL
