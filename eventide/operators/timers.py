"""Timer results computed in batch: follow-ups and periodic reports.

``followups`` emits an arrival row per click and one timer row per distinct
(key, ts + delay): a timer registered twice for the same instant fires once.

``periodic_reports`` reproduces a keyed timer that a click arms when none is
pending: the timer fires ``period`` after the arming click and reports the
key's cumulative count of rows with ts up to the firing time; the next
click after the firing arms it again. Each firing depends on the previous
one, so no window frame expresses it, and a key's rows can't simply be walked
where one key may hold a third of them. They are cut into time chunks instead:

1. For each chunk, a table says when the last timer armed in it fires, for
   every firing that may reach into it from before. Chains that start apart
   soon meet, so the table is short.
2. The tables of a key are followed in order, from each chunk's last firing to
   the next chunk's. This is the only step that sees a whole key, as a few rows
   for each chunk.
3. Each chunk, now knowing the firing that reaches into it, lists its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, plus

NEVER = -(1 << 63)  # no timer was armed before


def followups(df: DataFrame, key: str, ts: str, id_col: str, delay_us: int) -> DataFrame:
    """Arrival rows (kind 'arrival') and distinct timer rows (kind 'timer')."""
    rows = df.where(F.col(key).isNotNull())
    arrivals = rows.select(F.lit("arrival").alias("kind"), F.col(key),
                           F.col(id_col), F.col(ts).alias("at"))
    timers = (rows.select(F.col(key), plus(F.col(ts), delay_us).alias("at")).distinct()
                  .select(F.lit("timer").alias("kind"), F.col(key),
                          F.lit(None).cast("long").alias(id_col), "at"))
    return arrivals.unionByName(timers)


class _Chunks:
    """Rows sorted by key, chunk and time, for work on all chunks at once."""

    def __init__(self, frame: pd.DataFrame, period_us: int, chunk_us: int):
        self.keys, self.chunks = frame["_key"].to_numpy(), frame["_chunk"].to_numpy()
        self.us = frame["_us"].to_numpy()
        changes = (self.keys[1:] != self.keys[:-1]) | (self.chunks[1:] != self.chunks[:-1])
        self.first = np.flatnonzero(np.concatenate([[True], changes]))
        self.end = np.append(self.first[1:], len(frame))
        self.group = np.repeat(np.arange(len(self.first)), self.end - self.first)
        self.start_us = self.chunks[self.first] * chunk_us
        # Each chunk gets a stretch of one common time line, a period apart.
        self.shift = np.arange(len(self.first)) * (chunk_us + period_us + 1) - self.start_us
        self.line = self.us + self.shift[self.group]
        # The first row after the firing of a timer armed by each row.
        self.next = np.searchsorted(self.line, self.line + period_us, side="right")
        self.leaves = self.next >= self.end[self.group]


def _whole_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same sorted rows, in frames that cut no chunk of a key in two."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if not len(frame):
            continue
        last = (frame["_key"] == frame["_key"].iloc[-1]) & (frame["_chunk"] == frame["_chunk"].iloc[-1])
        held = frame[last]
        if not last.all():
            yield frame[~last]
    if held is not None and len(held):
        yield held


def _exit_tables(period_us: int, chunk_us: int):
    """Step 1: for firings before ``below``, the last timer of the chunk fires
    at ``leaves``. Firings from the greatest ``below`` on pass the chunk by."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_chunks(frames):
            rows = _Chunks(frame, period_us, chunk_us)
            here = np.arange(len(frame))
            last = np.where(rows.leaves, here, rows.next)
            while not np.array_equal(last, last[last]):
                last = last[last]
            # A firing from before reaches less than a period into the chunk.
            opens = here == rows.first[rows.group]
            before = np.concatenate([[0], rows.us[:-1]])
            entry = np.flatnonzero(opens | (rows.us > before) & (before < rows.start_us[rows.group] + period_us))
            group = rows.group[entry]
            differs = (last[entry][1:] != last[entry][:-1]) | (group[1:] != group[:-1])
            keep = entry[np.append(differs, True)]
            group = rows.group[keep]
            yield pd.DataFrame({"_key": rows.keys[keep], "_chunk": rows.chunks[keep],
                                "rows": (rows.end - rows.first)[group], "below": rows.us[keep],
                                "leaves": rows.us[last[keep]] + period_us})
    return run


def _entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Step 2: for each chunk, the firing that reaches it from before, the key's
    rows before it, and whether it is the key's last chunk."""
    names = ["_key", "_chunk", "fired", "earlier", "rows", "final"]
    open_chunk, passed = None, True
    for frame in frames:
        found = []
        for key, chunk, rows, below, leaves in frame[["_key", "_chunk", "rows", "below", "leaves"]].itertuples(index=False):
            if open_chunk is None or open_chunk[:2] != (key, chunk):
                fired, earlier = NEVER, 0
                if open_chunk is not None:
                    same = open_chunk[0] == key
                    found.append((*open_chunk, not same))
                    if same:
                        fired, earlier = after, open_chunk[3] + open_chunk[4]
                open_chunk, after, passed = (key, chunk, fired, earlier, rows), fired, True
            if passed and below > open_chunk[2]:
                after, passed = leaves, False
        if found:
            yield pd.DataFrame(found, columns=names)
    if open_chunk is not None:
        yield pd.DataFrame([(*open_chunk, True)], columns=names)


def _firings(period_us: int, chunk_us: int):
    """Step 3: the firings of each chunk. A timer that fires after the last row
    of its chunk is reported by the chunk that holds the next row, or by the
    key's last one."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_chunks(frames):
            heads = frame[frame["_us"] == NEVER]
            rows = _Chunks(frame[frame["_us"] != NEVER], period_us, chunk_us)
            fired, earlier, final = (heads[c].to_numpy() for c in ("fired", "earlier", "final"))
            reach = np.where(fired == NEVER, rows.start_us - 1, np.maximum(fired, rows.start_us - 1)) + rows.shift
            row = np.searchsorted(rows.line, reach, side="right")
            inside = row < rows.end
            told = np.flatnonzero((fired != NEVER) & (inside | final))
            found = [(told, fired[told], earlier[told] + row[told] - rows.first[told])]
            group, row = np.flatnonzero(inside), row[inside]
            while len(row):
                leaves, after = rows.leaves[row], rows.next[row]
                told = ~leaves | final[group]
                count = earlier[group] + np.where(leaves, rows.end[group], after) - rows.first[group]
                found.append((group[told], rows.us[row[told]] + period_us, count[told]))
                group, row = group[~leaves], after[~leaves]
            group, fire, count = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"_key": rows.keys[rows.first[group]], "fire_us": fire, "pv": count})
    return run


def periodic_reports(df: DataFrame, key: str, ts: str, period_us: int, chunk_us: int) -> DataFrame:
    """(key, fire_ts, pv) for every firing of the periodic report timer. A task
    holds no more than the rows of one key in one chunk at a time."""
    rows = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), bucket_id(F.col(ts), chunk_us).alias("_chunk"), F.unix_micros(ts).alias("_us"))

    def sorted_chunks(frame: DataFrame) -> DataFrame:
        return frame.repartition("_key", "_chunk").sortWithinPartitions("_key", "_chunk", "_us")

    tables = sorted_chunks(rows).mapInPandas(
        _exit_tables(period_us, chunk_us), "_key string, _chunk long, rows long, below long, leaves long")
    entries = (tables.repartition("_key").sortWithinPartitions("_key", "_chunk", "below").mapInPandas(
        _entries, "_key string, _chunk long, fired long, earlier long, rows long, final boolean"))
    none = F.lit(0).cast("long")
    led = entries.select("_key", "_chunk", F.lit(NEVER).alias("_us"), "fired", "earlier", "final").unionByName(
        rows.select("*", none.alias("fired"), none.alias("earlier"), F.lit(False).alias("final")))
    fired = sorted_chunks(led).mapInPandas(_firings(period_us, chunk_us), "_key string, fire_us long, pv long")
    return fired.select(F.col("_key").alias(key), F.timestamp_micros("fire_us").alias("fire_ts"), "pv")
