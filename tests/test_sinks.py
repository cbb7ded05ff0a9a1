"""Sinks deliver every row exactly once, in bounded batches, and replays
write nothing twice. Plans stay free of Cartesian products and row-at-a-time
Python."""

from __future__ import annotations

import importlib
import json
import os
import pkgutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import eventide.plans
from eventide.plans import clicks as click_plans
from eventide.plans import delivery, payments
from eventide.sinks import batches, buffered, files, keyvalue
from eventide.sources.tables import read_table
from helpers import sf_dir


def _read_jsonl(folder):
    out = {}
    for name in os.listdir(folder):
        if name.endswith(".jsonl"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out[name[:-6]] = [line.rstrip("\n") for line in fh]
    return out


def test_buffered_delivery_exactly_once(spark):
    d = sf_dir("sf0.001")
    layout = delivery.buffered_sink_batches(spark, d).repartition(3)
    layout = buffered.flush_layout(layout.drop("flush_id"), 10)
    folder = tempfile.mkdtemp(prefix="eventide-flushes-")
    cols = ["event_id", "user_id", "url", "ts"]
    buffered.deliver(layout, lambda: files.FolderFlushWriter(folder), cols)
    buffered.deliver(layout, lambda: files.FolderFlushWriter(folder), cols)
    flushes = _read_jsonl(folder)
    sizes_per_writer: dict[str, list[tuple[int, int]]] = {}
    for fid, lines in flushes.items():
        _, writer, number = fid.split("-")
        sizes_per_writer.setdefault(writer, []).append((int(number), len(lines)))
    for sizes in sizes_per_writer.values():
        sizes.sort()
        assert all(n == 10 for _, n in sizes[:-1]) and 1 <= sizes[-1][1] <= 10
    delivered = Counter(json.loads(x)["event_id"] for lines in flushes.values() for x in lines)
    expected = Counter(r.event_id for r in read_table(spark, d, "page_events").collect())
    assert delivered == expected


def test_registered_flush_layout_bounds(spark):
    d = sf_dir("sf0.001")
    sizes = (delivery.buffered_sink_batches(spark, d).groupBy("flush_id").count()
             .select(F.split("flush_id", "-").getItem(1).alias("w"),
                     F.split("flush_id", "-").getItem(2).cast("int").alias("n"), "count")
             .collect())
    by_writer: dict[str, list] = {}
    for r in sizes:
        by_writer.setdefault(r.w, []).append((r.n, r["count"]))
    for s in by_writer.values():
        s.sort()
        assert all(c == 10 for _, c in s[:-1]) and s[-1][1] <= 10


class FlakyLoader:
    """Fails the first attempt of every label, then stores it."""

    def __init__(self, folder):
        self.inner = files.FolderLoader(folder)
        self.seen = set()

    def __call__(self, label, lines):
        if label not in self.seen:
            self.seen.add(label)
            raise ConnectionError("made-up transient failure for the test")
        self.inner(label, lines)


def test_hash_upsert_is_idempotent(spark):
    d = sf_dir("sf0.001")
    fields = delivery.latest_url_upsert(spark, d)
    folder = tempfile.mkdtemp(prefix="eventide-hash-")

    def client_factory():
        def hset(name, pairs):
            for field, value in pairs:
                files._replace_file(folder, f"{abs(hash((name, field)))}.json",
                                    json.dumps([name, field, value]))
        return hset

    keyvalue.put_hash(fields, client_factory, "user_id", "url")
    keyvalue.put_hash(fields, client_factory, "user_id", "url")
    stored = set()
    for name in os.listdir(folder):
        if name.endswith(".json"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                stored.add(tuple(json.load(fh)))
    assert stored == {(r.hash, r.user_id, r.url) for r in fields.collect()}


def test_text_lines_round_trip(spark):
    d = sf_dir("odd")
    lines = delivery.click_file_sink(spark, d)
    out = os.path.join(tempfile.mkdtemp(prefix="eventide-text-"), "lines")
    files.write_lines(lines, out, max_records_per_file=files.records_per_file(120, 1 << 20))
    back = Counter(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert back == Counter(r.line for r in lines.collect())


def test_rebalance_sizes_differ_by_at_most_one(spark):
    d = sf_dir("sf0.01")
    df = click_plans.rebalance_events(spark, d, 7)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert df.rdd.getNumPartitions() == 7 and len(sizes) == 7
    assert max(sizes) - min(sizes) <= 1


def test_rebalanced_rows_are_read_compressed(spark, scratch_dir):
    """A partition holds an n-th of the table, so its one task must not read
    much more than the rows' own content. The clicks are made up."""
    made = spark.range(80_000).select(
        F.col("id").alias("event_id"),
        F.when(F.col("id") % 50 > 0, F.concat(F.lit("user"), F.xxhash64("id") % 900)).alias("user_id"),
        F.concat(F.lit("./prod?id="), F.xxhash64("id", F.lit(1)) % 2000).alias("url"),
        F.timestamp_millis(F.col("id") * 6000 + F.pmod(F.xxhash64("id"), F.lit(6000))).alias("ts"),
        F.timestamp_millis(F.col("id") * 6000 + 7000).alias("arrival_ts"))
    made.union(made.where("event_id < 5")).write.parquet(os.path.join(scratch_dir, "page_events.parquet"))
    df = click_plans.rebalance_events(spark, scratch_dir, 8)
    rows = df.collect()
    assert Counter(rows) == Counter(read_table(spark, scratch_dir, "page_events").collect())
    last_stage = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    shuffle = last_stage.collectLeaves().head().shuffle()
    written = shuffle.metrics().apply("shuffleBytesWritten").value()
    assert 0 < written < 30 * len(rows)


def _plans():
    out = []
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        mod = importlib.import_module(f"eventide.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append((info.name, attr[:-4].lower()))
    return sorted(out)


@pytest.mark.parametrize("module,name", _plans())
def test_plan_has_no_cartesian_or_row_python(spark, module, name):
    fn = getattr(importlib.import_module(f"eventide.plans.{module}"), name)
    plan = fn(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_delay_roll_up_joins_only_matched_orders(spark):
    """The delay roll-up keeps matched orders only, so its reconciliation
    join must plan as an inner join with the key's not-null test at the scan."""
    df = payments.reconciliation_delay_per_day(spark, sf_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan
    assert "Inner" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
