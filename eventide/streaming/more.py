"""More stream forms: event-time joins, reconciliation, periodic reports,
bounded recent lists, changelogs, bucket counts and sink jobs.

The interval join is Spark's stream-stream join: both inputs carry a
watermark and the join condition bounds event time, so Spark drops join
state once no later row can match. Reconciliation and the keyed processors
use ``applyInPandasWithState`` with their state in the query checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.text import event_text
from eventide.sinks import batches, buffered, files, keyvalue, upserts
from eventide.sources import clicklog, sitevisits, warehouse
from eventide.streaming.jobs import (LATEST_ARRIVAL, batch_names, per_batch_folder, start_query,
                                     stream_table)
from eventide.streaming.stateful import epoch_ms



def arrival_us():
    """Arrival time as epoch microseconds; keys' rows are ordered by it in pandas."""
    return F.unix_micros("arrival_ts").alias("arr_us")

# -- interval join -------------------------------------------------------------------


def stream_interval_join(spark: SparkSession, source: str, output: str, checkpoint: str,
                         delay: str = LATEST_ARRIVAL, available_now: bool = True,
                         interval: str = "10 seconds"):
    """Each purchase with the user's clicks from 5 s before to 10 s after;
    join state is bounded by the watermarks of both streams."""
    p = (stream_table(spark, source, "purchases").where(F.col("user_id").isNotNull())
         .withWatermark("ts", delay).alias("p"))
    c = (stream_table(spark, source, "page_events").where(F.col("user_id").isNotNull())
         .withWatermark("ts", delay).alias("c"))
    cond = F.expr("p.user_id = c.user_id AND c.ts >= p.ts - INTERVAL 5 SECONDS "
                  "AND c.ts <= p.ts + INTERVAL 10 SECONDS")
    joined = p.join(c, cond, "inner").select(
        F.col("p.user_id").alias("user_id"), F.col("p.order_id").alias("order_id"),
        F.col("p.ts").alias("order_ts"), F.col("c.event_id").alias("event_id"),
        F.col("c.url").alias("url"), F.col("c.ts").alias("click_ts"))
    writer = joined.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_query(writer, checkpoint, available_now, interval)


# -- payment reconciliation ------------------------------------------------------------


REC_SCHEMA = "order_id string, app_ms long, provider_ms long, label string"
REC_STATE = "app_ms long, provider_ms long, app_done boolean, provider_done boolean"
# How long a reported side keeps ignoring its own repeats (client retries and
# repeated callbacks come within seconds) before the order's state is dropped.
REPEAT_HORIZON_MS = 60_000


def _reconcile_order(app_wait_ms: int):
    """Earliest app and provider times of one order, decided once the
    watermark has passed everything that could still change the outcome: the
    app record's wait, and the callback's own time (callbacks wait 0 s for
    the app). A reported side ignores its repeats; the other side, should it
    come later, is reported on its own. State is dropped after the horizon."""
    def run(key: tuple, chunks: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        app_ms, prov_ms, app_done, prov_done = (
            state.get if state.exists else (None, None, False, False))
        if not state.hasTimedOut:
            for pdf in chunks:
                app = pdf["ts_ms"][pdf["side"] == "app"]
                prov = pdf["ts_ms"][pdf["side"] == "provider"]
                if len(app) and not app_done:
                    app_ms = int(app.min()) if app_ms is None else min(app_ms, int(app.min()))
                if len(prov) and not prov_done:
                    prov_ms = int(prov.min()) if prov_ms is None else min(prov_ms, int(prov.min()))
        app_open = app_ms is not None and not app_done
        prov_open = prov_ms is not None and not prov_done
        watermark = state.getCurrentWatermarkMs()
        if not app_open and not prov_open:
            if state.hasTimedOut:
                state.remove()
            else:  # only repeats: keep the state and its horizon
                state.update((app_ms, prov_ms, app_done, prov_done))
                state.setTimeoutTimestamp(watermark + REPEAT_HORIZON_MS)
            return
        due = max(([app_ms + app_wait_ms] if app_open else []) + ([prov_ms] if prov_open else []))
        if due >= watermark and not state.hasTimedOut:
            state.update((app_ms, prov_ms, app_done, prov_done))
            state.setTimeoutTimestamp(due + 1)
            return
        if app_open and prov_open and app_ms <= prov_ms <= app_ms + app_wait_ms:
            out = [(key[0], app_ms, prov_ms, "matched")]
        else:
            out = [(key[0], app_ms, None, "provider_missing")] if app_open else []
            out += [(key[0], None, prov_ms, "app_missing")] if prov_open else []
        state.update((app_ms, prov_ms, app_done or app_open, prov_done or prov_open))
        state.setTimeoutTimestamp(max(due, watermark) + REPEAT_HORIZON_MS)
        frame = pd.DataFrame(out, columns=["order_id", "app_ms", "provider_ms", "label"])
        frame["app_ms"] = frame["app_ms"].astype("Int64")
        frame["provider_ms"] = frame["provider_ms"].astype("Int64")
        yield frame
    return run


def reconcile_streams(app: DataFrame, provider: DataFrame, output: str, checkpoint: str,
                      delay: str = LATEST_ARRIVAL, available_now: bool = True,
                      interval: str = "10 seconds", app_wait_s: int = 5):
    """Reconcile app records with provider callbacks as they arrive.

    Both inputs are watermarked and merged; each order keeps its earliest
    app and callback times in state and is reported, matched or unmatched,
    once its wait has passed the watermark; repeats arriving soon after the
    report are ignored, and the order's state is then dropped.
    """
    merged = app.withWatermark("ts", delay).select(
        "order_id", F.lit("app").alias("side"), "ts").unionByName(
        provider.withWatermark("ts", delay).select(
            "order_id", F.lit("provider").alias("side"), "ts"))
    labelled = (merged.withColumn("ts_ms", epoch_ms("ts")).groupBy("order_id")
                .applyInPandasWithState(_reconcile_order(app_wait_s * 1000), REC_SCHEMA,
                                        REC_STATE, "append", GroupStateTimeout.EventTimeTimeout)
                .select("order_id", F.timestamp_millis("app_ms").alias("app_ts"),
                        F.timestamp_millis("provider_ms").alias("provider_ts"), "label"))
    writer = labelled.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_query(writer, checkpoint, available_now, interval)


def stream_reconciliation(spark: SparkSession, source: str, output: str, checkpoint: str,
                          delay: str = LATEST_ARRIVAL, available_now: bool = True,
                          interval: str = "10 seconds"):
    """Reconcile the app and provider tables of ``source`` as streams."""
    return reconcile_streams(stream_table(spark, source, "app_payments"),
                             stream_table(spark, source, "provider_payments"),
                             output, checkpoint, delay, available_now, interval)


# -- periodic reports -------------------------------------------------------------------

PV_SCHEMA = "user_id string, fire_ms long, pv long"
PV_STATE = "counted long, last_fire long, waiting array<long>"


def _periodic_reports(period_ms: int):
    """Count and timer per user. Times wait in state until the watermark
    passes a firing; the earliest waiting time after the last firing arms
    the next one."""
    def run(key: tuple, chunks: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        counted, last_fire, waiting = (state.get if state.exists else (0, None, []))
        waiting = list(waiting)
        if not state.hasTimedOut:
            for pdf in chunks:
                waiting.extend(pdf["ts_ms"].tolist())
        t = np.sort(np.asarray(waiting, dtype=np.int64))
        if last_fire is not None:
            before = int(np.searchsorted(t, last_fire, side="right"))
            counted, t = counted + before, t[before:]
        wm = state.getCurrentWatermarkMs()
        out = []
        while len(t):
            fire = int(t[0]) + period_ms
            if fire > wm:
                state.setTimeoutTimestamp(fire)
                break
            j = int(np.searchsorted(t, fire, side="right"))
            counted += j
            out.append((key[0], fire, counted))
            last_fire, t = fire, t[j:]
        if len(t) or last_fire is not None:
            state.update((counted, last_fire, t.tolist()))
        if out:
            yield pd.DataFrame(out, columns=["user_id", "fire_ms", "pv"])
    return run


def periodic_reports_stream(clicks: DataFrame, period_s: int = 10,
                            watermark: str = LATEST_ARRIVAL) -> DataFrame:
    return (clicks.where(F.col("user_id").isNotNull()).withWatermark("ts", watermark)
                  .select("user_id", "ts", epoch_ms("ts").alias("ts_ms")).groupBy("user_id")
                  .applyInPandasWithState(_periodic_reports(period_s * 1000), PV_SCHEMA,
                                          PV_STATE, "append",
                                          GroupStateTimeout.EventTimeTimeout)
                  .select("user_id", F.timestamp_millis("fire_ms").alias("fire_ts"), "pv"))


# -- bounded recent list -------------------------------------------------------------------

RECENT_SCHEMA = "user_id string, recent array<long>, total long"
RECENT_STATE = "recent array<long>, total long"


def _recent(n: int):
    def run(key: tuple, chunks: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        recent, total = (list(state.get[0]), state.get[1]) if state.exists else ([], 0)
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(
            ["arr_us", "event_id"], kind="stable")
        recent = (recent + rows["event_id"].tolist())[-n:]
        total += len(rows)
        state.update((recent, total))
        yield pd.DataFrame({"user_id": [key[0]], "recent": [recent], "total": [total]})
    return run


def recent_clicks_stream(clicks: DataFrame, n: int = 10) -> DataFrame:
    """Per user, the last ``n`` event ids and the total, updated per batch."""
    return (clicks.where(F.col("user_id").isNotNull())
                  .select("user_id", "event_id", arrival_us()).groupBy("user_id")
                  .applyInPandasWithState(_recent(n), RECENT_SCHEMA, RECENT_STATE, "update",
                                          GroupStateTimeout.NoTimeout))


# -- changelog --------------------------------------------------------------------------------

CHANGE_SCHEMA = "user_id string, op string, cnt long"
CHANGE_STATE = "cnt long"


def _changelog(key: tuple, chunks: Iterator[pd.DataFrame],
               state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks), ignore_index=True).sort_values(
        ["arr_us", "event_id"], kind="stable")
    has_url = rows["url"].notna().tolist()
    out = []
    cnt = state.get[0] if state.exists else None
    for counted in has_url:
        if cnt is None:
            cnt = 1 if counted else 0
            out.append(("+I", cnt))
        elif counted:
            out.append(("-U", cnt))
            cnt += 1
            out.append(("+U", cnt))
    state.update((cnt,))
    if out:
        yield pd.DataFrame({"user_id": [key[0]] * len(out), "op": [o for o, _ in out],
                            "cnt": [c for _, c in out]})


def changelog_stream(clicks: DataFrame) -> DataFrame:
    """``+I`` / ``-U`` / ``+U`` rows of the per-user count of non-null URLs."""
    return (clicks.select("user_id", "url", arrival_us(), "event_id").groupBy("user_id")
                  .applyInPandasWithState(_changelog, CHANGE_SCHEMA, CHANGE_STATE, "append",
                                          GroupStateTimeout.NoTimeout))


# -- bucket counts with eviction ------------------------------------------------------------


def bucket_counts_stream(clicks: DataFrame, bucket: str = "10 milliseconds",
                         watermark: str = LATEST_ARRIVAL) -> DataFrame:
    """Clicks per user and bucket, emitted once when the watermark closes
    the bucket; Spark then evicts the bucket's state."""
    return (clicks.where(F.col("user_id").isNotNull()).withWatermark("ts", watermark)
                  .groupBy("user_id", F.window("ts", bucket).alias("b"))
                  .agg(F.count(F.lit(1)).alias("cnt"))
                  .select("user_id", F.col("b.start").alias("bucket_start"),
                          F.col("b.end").alias("bucket_end"), "cnt"))


# -- site-visit JSON load ---------------------------------------------------------------------


def stream_visit_load(spark: SparkSession, source: str, rejects: str, checkpoint: str,
                      loader_factory: Callable[[], batches.Loader],
                      available_now: bool = True, interval: str = "1 second"):
    """Parse arriving messages; quarantine rejects per micro-batch and load
    accepted rows as JSON in labelled batches of at most 3 with retries."""
    messages = stream_table(spark, source, "visit_messages")
    name = batch_names(spark, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = sitevisits.parse_visit_messages(batch).persist()
        try:
            (sitevisits.rejected_messages(parsed).write.mode("overwrite")
             .parquet(os.path.join(rejects, f"batch_id={batch_id}")))
            rows = sitevisits.accepted_visits(parsed).withColumn(
                "json", F.to_json(F.struct("siteid", "citycode", "username", "pv")))
            batches.load_json_batches(rows, "json", loader_factory, name(batch_id))
        finally:
            parsed.unpersist()

    return start_query(messages.writeStream.foreachBatch(run), checkpoint, available_now, interval)


def stream_visit_insert(spark: SparkSession, source: str, rejects: str, checkpoint: str,
                        options: dict[str, str], available_now: bool = True, interval: str = "1 second",
                        retries: int = 3):
    """Parse arriving messages and insert the accepted ones into the warehouse
    table, three rows to a statement.

    The rows of a micro-batch and its name become visible in one transaction. A
    stream that is stopped anywhere and started again finds the name, or no trace
    of the micro-batch, so each row is in the table once.
    """
    messages = stream_table(spark, source, "visit_messages")
    name = batch_names(spark, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = sitevisits.parse_visit_messages(batch).persist()
        try:
            (sitevisits.rejected_messages(parsed).write.mode("overwrite")
             .parquet(os.path.join(rejects, f"batch_id={batch_id}")))
            rows = sitevisits.accepted_visits(parsed)
            batches.with_retries(lambda: warehouse.insert_batch(
                spark, rows, name(batch_id), {"batchsize": "3", **options}), retries)
        finally:
            parsed.unpersist()

    return start_query(messages.writeStream.foreachBatch(run), checkpoint, available_now, interval)


def load_enriched_visits(visits: DataFrame, loader_factory: Callable[[], batches.Loader],
                         label: str, log: files.LoadLog | None = None) -> None:
    """Enrich a site-visit table (or a scan of the warehouse) and load it.
    ``log`` keeps a label from being used for a table that has changed."""
    rows = sitevisits.enrich_visit(visits)
    if log:
        log.enter(label, batches.fingerprint(rows, "json"))
    batches.load_json_batches(rows, "json", loader_factory, label)


# -- sink jobs ----------------------------------------------------------------------------------


def stream_click_files(spark: SparkSession, source: str, output: str, checkpoint: str,
                       available_now: bool = True, roll_interval: str = "1 minute",
                       max_records_per_file: int | None = files.records_per_file()):
    """Every click as a UTF-8 text line in rolling files below ``output``."""
    clicks = stream_table(spark, source, "page_events")
    lines = clicks.select(event_text(F.col("user_id"), F.col("url"), F.col("ts")).alias("line"))
    return files.stream_lines(lines, output, checkpoint, roll_interval=roll_interval,
                              max_records_per_file=max_records_per_file,
                              available_now=available_now)


def stream_buffered_clicks(spark: SparkSession, source: str, checkpoint: str,
                           writer_factory: Callable[[], buffered.FlushWriter], size: int = 10,
                           available_now: bool = True, interval: str = "10 seconds"):
    """Deliver clicks to an external writer in flushes of ``size``."""
    clicks = stream_table(spark, source, "page_events").select(
        "event_id", "user_id", "url", "ts")
    run = buffered.deliver_stream_batch(size, writer_factory,
                                        ["event_id", "user_id", "url", "ts"], batch_names(spark, checkpoint))
    return start_query(clicks.writeStream.foreachBatch(run), checkpoint, available_now, interval)


def stream_upserts(rows: DataFrame, store: str, target: str, checkpoint: str, mode: str,
                   available_now: bool = True, interval: str = "10 seconds"):
    """Send the changed rows of each micro-batch to a caller's store (see ``upserts``)."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(upserts.send_batch(store, target))
    return start_query(writer, checkpoint, available_now, interval)


FOLDER_STORE = "eventide.sinks.files:FolderStore"


def stream_latest_urls(spark: SparkSession, source: str, target: str, checkpoint: str, store: str = FOLDER_STORE,
                       available_now: bool = True, interval: str = "10 seconds"):
    """Keep each user's latest URL in the hash 'Events'. Spark remembers the
    latest click of each user, so a click that arrived earlier but is delivered
    in a later file changes nothing."""
    clicks = stream_table(spark, source, "page_events")
    latest = keyvalue.latest_values(clicks, "user_id", "url", [F.col("arrival_ts"), F.col("event_id")], "Events")
    return stream_upserts(latest, store, target, checkpoint, "update", available_now, interval)


def stream_url_cells(spark: SparkSession, source: str, target: str, checkpoint: str, store: str = FOLDER_STORE,
                     available_now: bool = True, interval: str = "10 seconds"):
    """Put one wide-column cell for each URL that was not seen before."""
    cells = keyvalue.wide_cells(stream_table(spark, source, "page_events"), "url")
    return stream_upserts(cells, store, target, checkpoint, "append", available_now, interval)


def kafka_click_rewrite(lines: DataFrame, suffix: str = "kafka") -> DataFrame:
    """Kafka records (``value`` bytes) to rewritten click text values;
    lines that do not parse produce nothing."""
    text = lines.select(F.col("value").cast("string").alias("value"),
                        (F.col("partition").cast("long") * F.lit(1 << 40)
                         + F.col("offset")).alias("line_id"))
    parsed = clicklog.accepted_clicks(clicklog.parse_click_lines(text))
    return parsed.select(event_text(F.concat("user_id", F.lit(suffix)),
                                    F.concat("url", F.lit(suffix)), F.col("ts")).alias("value"))


def kafka_rewrite_job(spark: SparkSession, servers: str, source_topic: str,
                      target_topic: str, checkpoint: str, group: str | None = None):
    """Read a topic from the latest offset when the query has no checkpoint,
    rewrite the clicks and write unkeyed string values to another topic."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", source_topic).option("startingOffsets", "latest"))
    if group:
        reader = reader.option("kafka.group.id", group)
    out = kafka_click_rewrite(reader.load())
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("topic", target_topic).option("checkpointLocation", checkpoint)
               .start())


def stream_bucket_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         available_now: bool = True, interval: str = "10 seconds"):
    """Per-user 10 ms bucket counts, appended once per closed bucket."""
    counts = bucket_counts_stream(stream_table(spark, source, "page_events"))
    writer = counts.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_query(writer, checkpoint, available_now, interval)


def stream_changelog(spark: SparkSession, source: str, output: str, checkpoint: str,
                     available_now: bool = True, interval: str = "10 seconds"):
    """Append the changelog rows of every micro-batch to ``output``."""
    changes = changelog_stream(stream_table(spark, source, "page_events"))
    writer = changes.writeStream.foreachBatch(per_batch_folder(output))
    return start_query(writer, checkpoint, available_now, interval)


# -- chained window aggregates --------------------------------------------------------------


def unique_visitors_stream(clicks: DataFrame, delay: str = LATEST_ARRIVAL,
                           size: str = "10 seconds") -> DataFrame:
    """Exact distinct users per tumbling window: a (window, user) aggregate
    chained into a per-window count, each emitted once in append mode."""
    per_user = (clicks.where(F.col("user_id").isNotNull()).withWatermark("ts", delay)
                      .groupBy(F.window("ts", size).alias("w"), "user_id")
                      .agg(F.count(F.lit(1)).alias("_n")))
    per_window = (per_user.groupBy(F.window(F.window_time("w"), size).alias("w2"))
                          .agg(F.count(F.lit(1)).alias("uv")))
    return per_window.select(F.col("w2.start").alias("window_start"),
                             F.col("w2.end").alias("window_end"), "uv")


def top_urls_stream(clicks: DataFrame, n: int = 3, delay: str = LATEST_ARRIVAL,
                    size_s: int = 20, slide_s: int = 10) -> DataFrame:
    """Top ``n`` URLs per sliding window: URL counts per window, then per
    window the ``n`` best (count descending, URL ascending). Each sliding
    window ends in its own slide-wide bucket, which keys the second stage."""
    counts = (clicks.where(F.col("url").isNotNull()).withWatermark("ts", delay)
                    .groupBy(F.window("ts", f"{size_s} seconds", f"{slide_s} seconds").alias("w"),
                             "url")
                    .agg(F.count(F.lit(1)).alias("cnt")))
    best = (counts.groupBy(F.window(F.window_time("w"), f"{slide_s} seconds").alias("b"))
                  .agg(F.slice(F.sort_array(F.collect_list(
                      F.struct((-F.col("cnt")).alias("neg"), F.col("url").alias("url")))), 1, n)
                      .alias("top")))
    ranked = best.select(F.col("b.end").alias("window_end"),
                         F.posexplode("top").alias("pos", "t"))
    return ranked.select(
        (F.col("window_end") - F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_start"),
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.url").alias("url"), (-F.col("t.neg")).alias("cnt"))


def sessions_stream(clicks: DataFrame, gap: str = "2 seconds",
                    delay: str = LATEST_ARRIVAL) -> DataFrame:
    """Clicks per user session (gap-based), each session emitted once when
    the watermark passes its end."""
    return (clicks.where(F.col("user_id").isNotNull()).withWatermark("ts", delay)
                  .groupBy("user_id", F.session_window("ts", gap).alias("s"))
                  .agg(F.count(F.lit(1)).alias("cnt"))
                  .select("user_id", F.col("s.start").alias("session_start"),
                          F.col("s.end").alias("session_end"), "cnt"))


# -- two-input union and its watermark ------------------------------------------------------


def union_click_stream(page_events: DataFrame, click_lines: DataFrame,
                       page_delay: str = LATEST_ARRIVAL, log_delay: str = "5 seconds") -> DataFrame:
    """Typed clicks and parsed log clicks as one stream, each input with its
    own watermark; Spark's merged watermark is the smaller of the two."""
    typed = page_events.withWatermark("ts", page_delay).select(
        F.lit("page_events").alias("source"), F.col("event_id").alias("id"),
        "user_id", "url", "ts")
    logged = clicklog.accepted_clicks(clicklog.parse_click_lines(click_lines)).withWatermark(
        "ts", log_delay).select(F.lit("click_lines").alias("source"),
                                F.col("line_id").alias("id"), "user_id", "url", "ts")
    return typed.unionByName(logged)


def stream_union_clicks(spark: SparkSession, source: str, output: str, checkpoint: str,
                        available_now: bool = True, interval: str = "10 seconds"):
    merged = union_click_stream(stream_table(spark, source, "page_events"),
                                stream_table(spark, source, "click_lines"))
    writer = merged.writeStream.format("parquet").option("path", output).outputMode("append")
    return start_query(writer, checkpoint, available_now, interval)


TRACE_SCHEMA = "source string, id long, ts_us long, watermark_ms long"


def _watermark_trace(key: tuple, chunks: Iterator[pd.DataFrame],
                     state: GroupState) -> Iterator[pd.DataFrame]:
    wm = state.getCurrentWatermarkMs()
    for pdf in chunks:
        mark = wm if wm > 0 else None
        yield pd.DataFrame({"source": pdf["source"], "id": pdf["id"], "ts_us": pdf["ts_us"],
                            "watermark_ms": pd.array([mark] * len(pdf), dtype="Int64")})


def watermark_trace_stream(merged: DataFrame) -> DataFrame:
    """Each merged row with the watermark in force when its micro-batch ran
    (null before the first watermark); the stream form of the per-row trace."""
    return (merged.withColumn("_b", F.pmod(F.xxhash64("source", "id"), F.lit(256)))
                  .withColumn("ts_us", F.unix_micros("ts"))
                  .groupBy("_b")
                  .applyInPandasWithState(_watermark_trace, TRACE_SCHEMA, "unused int",
                                          "append", GroupStateTimeout.NoTimeout)
                  .select("source", "id", F.timestamp_micros("ts_us").alias("ts"),
                          F.timestamp_millis("watermark_ms").alias("watermark")))


# -- running counts and the running leader ------------------------------------------------

RUNNING_SCHEMA = "event_id long, user_id string, cnt long"
COUNT_STATE = "cnt long"


def _running_counts(key: tuple, chunks: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks), ignore_index=True).sort_values(
        ["arr_us", "event_id"], kind="stable", ignore_index=True)
    start = state.get[0] if state.exists else 0
    cnt = np.arange(start + 1, start + len(rows) + 1, dtype=np.int64)
    state.update((int(cnt[-1]),))
    yield pd.DataFrame({"event_id": rows["event_id"], "user_id": rows["user_id"], "cnt": cnt})


def running_counts_stream(clicks: DataFrame) -> DataFrame:
    """Each click with its user's count so far, the count kept in state."""
    return (clicks.where(F.col("user_id").isNotNull())
                  .select("event_id", "user_id", arrival_us()).groupBy("user_id")
                  .applyInPandasWithState(_running_counts, RUNNING_SCHEMA, COUNT_STATE,
                                          "append", GroupStateTimeout.NoTimeout))


def stream_leader_updates(spark: SparkSession, source: str, leader_table: str,
                          checkpoint: str, available_now: bool = True,
                          interval: str = "10 seconds"):
    """Running leader of the most active user. Counts per user are kept in
    update mode; each micro-batch folds its changed counts into the stored
    leader (greater count wins, the later batch wins a tie) and writes the
    new leader under its batch id when it changed."""
    counts = (stream_table(spark, source, "page_events").where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt")))

    def fold(batch: DataFrame, batch_id: int) -> None:
        best = batch.orderBy(F.col("cnt").desc(), F.col("user_id")).limit(1)
        # No folder yet means no leader yet; any other read error must stop the job.
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(leader_table)
        store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        prior_cnt = None
        if store.exists(folder):
            prior_cnt = (spark.read.schema("user_id string, cnt long, batch_id long")
                         .parquet(leader_table).where(F.col("batch_id") < batch_id)
                         .orderBy(F.col("batch_id").desc()).first())
        top = best.first()
        if top is None:
            return
        if prior_cnt is None or top["cnt"] >= prior_cnt["cnt"]:
            (best.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .parquet(os.path.join(leader_table, f"batch_id={batch_id}")))

    writer = counts.writeStream.outputMode("update").foreachBatch(fold)
    return start_query(writer, checkpoint, available_now, interval)


# -- count windows ---------------------------------------------------------------------------

COUNT_WINDOW_SCHEMA = ("user_id string, k long, cnt long, first_event_id long, "
                       "last_event_id long")
COUNT_WINDOW_STATE = "k long, last_ids array<long>"


def _count_windows(size: int, every: int):
    def run(key: tuple, chunks: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        k, last = (state.get[0], list(state.get[1])) if state.exists else (0, [])
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(
            ["arr_us", "event_id"], kind="stable")
        out = []
        for eid in rows["event_id"].tolist():
            k += 1
            last = (last + [eid])[-size:]
            if k % every == 0:
                out.append((key[0], k, min(k, size), last[0], eid))
        state.update((k, last))
        if out:
            yield pd.DataFrame(out, columns=["user_id", "k", "cnt", "first_event_id",
                                             "last_event_id"])
    return run


def count_windows_stream(clicks: DataFrame, size: int = 10, every: int = 2) -> DataFrame:
    """On every ``every``-th click of a user, the window of its last ``size``
    clicks; the last ids and the click number live in list state."""
    return (clicks.where(F.col("user_id").isNotNull())
                  .select("user_id", "event_id", arrival_us()).groupBy("user_id")
                  .applyInPandasWithState(_count_windows(size, every), COUNT_WINDOW_SCHEMA,
                                          COUNT_WINDOW_STATE, "append",
                                          GroupStateTimeout.NoTimeout))
