"""Keyed state and timers on streams, with ``applyInPandasWithState``.

Each processor keeps a small per-key state in the query's checkpoint (the
previous action of a user), so a restarted query continues where it stopped;
timers are described in ``timers``. Rows of one key inside a micro-batch
arrive unordered and possibly in several pandas chunks; processors collect
a key's chunks and sort them before use. Across micro-batches a key's rows
must keep rising in the processing order.

Times enter and leave the pandas functions as epoch milliseconds or
microseconds (longs), converted by Spark on both sides, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.operators.lateness import counts_with_lateness, label_rows, too_late_rows
from eventide.plans.common import GLOBAL_CHUNK_US, seconds_to_hours
from eventide.plans.lateness import DELAY_US, LATENESS_US, WINDOW_US
from eventide.plans.rules import match_rules
from eventide.sources import clicklog
from eventide.streaming import timers
from eventide.streaming.jobs import (LATEST_ARRIVAL, append_to_parquet, per_batch_folder, run_to_end,
                                     start_query, stream_table)


def epoch_ms(col: str):
    """Epoch milliseconds of a TIMESTAMP column, rounded down."""
    return F.floor(F.unix_micros(col) / 1000).cast("long")


# -- previous action per user ----------------------------------------------------

PAIR_SCHEMA = ("user_id string, action_id long, action string, ts_us long, "
               "prev_action string, prev_action_id long")
PREV_STATE = "action string, action_id long"


def _pair_with_previous(key: tuple, chunks: Iterator[pd.DataFrame],
                        state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks), ignore_index=True).sort_values(
        ["ts_us", "action_id"], kind="stable", ignore_index=True)
    prev_action = rows["action"].shift(1).astype(object)
    prev_id = rows["action_id"].astype("Int64").shift(1)
    if state.exists:
        last_action, last_id = state.get
        prev_action.iloc[0] = last_action
        prev_id.iloc[0] = last_id
    else:
        prev_action.iloc[0] = None
    state.update((rows["action"].iloc[-1], int(rows["action_id"].iloc[-1])))
    yield pd.DataFrame({
        "user_id": rows["user_id"], "action_id": rows["action_id"],
        "action": rows["action"], "ts_us": rows["ts_us"],
        "prev_action": prev_action, "prev_action_id": prev_id,
    })


def consecutive_actions_stream(actions: DataFrame) -> DataFrame:
    """Each streamed action with the user's previous one, kept in state."""
    return (actions.where(F.col("user_id").isNotNull())
                   .select("user_id", "action_id", "action", F.unix_micros("ts").alias("ts_us"))
                   .groupBy("user_id")
                   .applyInPandasWithState(_pair_with_previous, PAIR_SCHEMA, PREV_STATE,
                                           "append", GroupStateTimeout.NoTimeout)
                   .select("user_id", "action_id", "action",
                           F.timestamp_micros("ts_us").alias("ts"), "prev_action",
                           "prev_action_id"))


def stream_rules(spark: SparkSession, source_dir: str, rules_table: str, checkpoint: str,
                 available_now: bool = True, interval: str = "10 seconds"):
    """Append arriving rule versions to the rule table read by the matcher."""
    rules = stream_table(spark, source_dir, "action_rules")
    writer = (rules.writeStream.format("parquet").option("path", rules_table)
                   .outputMode("append"))
    return start_query(writer, checkpoint, available_now, interval)


def stream_rule_matches(spark: SparkSession, source_dir: str, rules_table: str,
                        output: str, checkpoint: str, available_now: bool = True,
                        interval: str = "10 seconds"):
    """Match streamed actions against the rule versions known when each
    micro-batch runs; every version applies from its own valid_from."""
    pairs = consecutive_actions_stream(stream_table(spark, source_dir, "user_actions"))

    def match(batch: DataFrame, batch_id: int) -> None:
        rules = spark.read.parquet(rules_table)
        per_batch_folder(output)(match_rules(batch, rules), batch_id)

    writer = pairs.writeStream.foreachBatch(match)
    return start_query(writer, checkpoint, available_now, interval)


# -- follow-up timers -------------------------------------------------------------------


def event_time_followups_stream(clicks: DataFrame, delay_s: int = 10,
                                watermark: str = LATEST_ARRIVAL) -> DataFrame:
    """Arrival rows at once and, per user, one timer row per distinct
    instant ``ts + delay`` once the watermark passes it."""
    return (clicks.where(F.col("user_id").isNotNull())
                  .withWatermark("ts", watermark)
                  .select("user_id", "event_id", "ts", epoch_ms("ts").alias("ts_ms"))
                  .groupBy("user_id")
                  .transformWithStateInPandas(timers.EventTimeFollowUps(delay_s * 1000), timers.FOLLOWUPS,
                                              "append", "EventTime")
                  .select("kind", "user_id", "event_id",
                          F.timestamp_millis("at_ms").alias("at")))


def processing_time_followups_stream(clicks: DataFrame, delay_s: int = 10) -> DataFrame:
    """Per click, a follow-up row fired ``delay`` later on the wall clock."""
    return (clicks.where(F.col("user_id").isNotNull()).select("user_id", "event_id")
                  .groupBy("user_id")
                  .transformWithStateInPandas(timers.ClockFollowUps(delay_s * 1000), timers.CLOCK_FOLLOWUPS,
                                              "append", "ProcessingTime")
                  .select("user_id", "event_id", F.timestamp_millis("due_ms").alias("due"),
                          F.timestamp_millis("fired_ms").alias("fired_at")))


# -- late-data labels ------------------------------------------------------------------


def stream_url_views_with_lateness(spark: SparkSession, source_dir: str, output: str,
                                   checkpoint: str, available_now: bool = True,
                                   interval: str = "10 seconds",
                                   max_files_per_trigger: int | None = None):
    """The late-data job on a stream: every micro-batch adds the view counts
    of its on-time and late rows per URL window to ``output/increments`` and
    routes its too-late rows to ``output/too_late``."""
    clicks = stream_table(spark, source_dir, "page_events", max_files_per_trigger)
    return _count_in_arrival_order(clicks, ["arrival_ts", "event_id"], output, checkpoint, available_now, interval)


def stream_log_url_views(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                         available_now: bool = True, interval: str = "10 seconds",
                         max_files_per_trigger: int | None = None):
    """The late-data job from raw log lines: as above for the lines that
    parse; the others go to ``output/rejects`` by a query of their own, which
    is read to its end first when only the arrived files are wanted."""
    parsed = clicklog.parse_click_lines(stream_table(spark, source_dir, "click_lines", max_files_per_trigger))
    rejects = append_to_parquet(clicklog.rejected_lines(parsed), os.path.join(output, "rejects"),
                                os.path.join(checkpoint, "rejects"), available_now, interval)
    if available_now:
        run_to_end(rejects)
    clicks = clicklog.accepted_clicks(parsed, extra=("received",))
    return _count_in_arrival_order(clicks, ["received", "line_id"], output, os.path.join(checkpoint, "clicks"),
                                   available_now, interval)


def _count_in_arrival_order(clicks: DataFrame, order: list[str], output: str, checkpoint: str,
                            available_now: bool, interval: str):
    """Label the rows of each micro-batch as if the watermark advanced after
    every row, and count or route them by their labels.

    Spark's own watermark stands still within a micro-batch. So each one scans
    its rows in ``order``, whose first column is the arrival time, and starts
    from the greatest event time of all rows before it. That time is kept in
    ``output/progress`` under the number of the micro-batch; a replay finds the
    one it started from and replaces what it wrote. Labels don't depend on where
    the stream is cut, as long as files arrive in the order of their rows.
    """
    progress = os.path.join(output, "progress")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.parquet(os.path.join(progress, f"batch_id={batch_id - 1}")).first()["seen_us"]
                  if batch_id else None)
        batch = batch.persist()
        labelled = label_rows(batch, "ts", [F.col(c) for c in order], F.col(order[0]), GLOBAL_CHUNK_US, DELAY_US,
                              WINDOW_US, LATENESS_US, super_chunk=seconds_to_hours, seen_us=before).persist()
        try:
            counts_with_lateness(labelled, "url").write.mode("overwrite").parquet(
                os.path.join(output, "increments", f"batch_id={batch_id}"))
            too_late_rows(labelled).select(batch.columns).write.mode("overwrite").parquet(
                os.path.join(output, "too_late", f"batch_id={batch_id}"))
            seen = F.greatest(F.max(F.unix_micros("ts")), F.lit(before).cast("long"))
            batch.agg(seen.alias("seen_us")).write.mode("overwrite").parquet(
                os.path.join(progress, f"batch_id={batch_id}"))
        finally:
            labelled.unpersist()
            batch.unpersist()

    return start_query(clicks.writeStream.foreachBatch(run), checkpoint, available_now, interval)


def current_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Counts so far per URL window: the sum of all increments."""
    inc = spark.read.parquet(os.path.join(output, "increments"))
    return (inc.groupBy("url", "window_start").agg(F.sum("cnt").alias("cnt"))
               .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 10 SECONDS")))
