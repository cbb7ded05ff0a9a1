"""Event-time windows: tumbling, sliding, gapped sliding, session and count.

Tumbling windows use Spark's ``window`` so the same code runs on streams
with a watermark. Sliding windows are computed from *panes*: rows are first
aggregated per tumbling slice of ``slide`` (a partial aggregate before the
shuffle), and only those pane totals are copied into the ``size / slide``
windows that cover them. Expanding aggregated panes instead of raw rows
keeps the fan-out proportional to the number of distinct (key, pane)
pairs, not to the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, floor_to, plus
from eventide.operators.ordered import ordered_scan


# Slides per block when visitors are counted. Their bits and those of the
# longest window that starts in the block fit a long.
SLICES = 32


def seconds(us: int) -> str:
    """A Spark duration string for a number of microseconds."""
    return f"{us} microseconds"


def tumbling(df: DataFrame, ts: str, size_us: int) -> DataFrame:
    """Add ``window_start`` / ``window_end`` of the epoch-aligned window."""
    w = F.window(F.col(ts), seconds(size_us))
    return (df.withColumn("_w", w)
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end"))
              .drop("_w"))


def tumbling_counts(df: DataFrame, ts: str, size_us: int, keys: Sequence[str],
                    out: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window; empty windows give no row."""
    return (df.groupBy(F.window(F.col(ts), seconds(size_us)).alias("w"), *keys)
              .agg(F.count(F.lit(1)).alias(out))
              .select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), out))


def pane_windows(pane_start: Column, size_us: int, slide_us: int) -> Column:
    """Starts of the sliding windows that contain the pane starting at
    ``pane_start`` (``size_us / slide_us`` of them)."""
    if size_us % slide_us:
        raise ValueError("pane expansion needs size to be a multiple of slide")
    n = size_us // slide_us
    us = F.unix_micros(pane_start)
    return F.array(*[F.timestamp_micros(us - F.lit(k * slide_us)) for k in range(n)])


def sliding_counts(df: DataFrame, ts: str, size_us: int, slide_us: int,
                   keys: Sequence[str], out: str = "cnt") -> DataFrame:
    """Rows per key and sliding window [start, start + size), starts every
    ``slide``; aggregated per pane first, then expanded."""
    panes = (df.groupBy(*keys, floor_to(F.col(ts), slide_us).alias("_pane"))
               .agg(F.count(F.lit(1)).alias("_n")))
    expanded = panes.select(*keys, "_n",
                            F.explode(pane_windows(F.col("_pane"), size_us, slide_us))
                            .alias("window_start"))
    return (expanded.groupBy("window_start", *keys)
                    .agg(F.sum("_n").alias(out))
                    .withColumn("window_end", plus(F.col("window_start"), size_us))
                    .select("window_start", "window_end", *keys, out))


def sliding_visitors(df: DataFrame, ts: str, size_us: int, slide_us: int, user: str) -> DataFrame:
    """Distinct users per sliding window: window_start and uv.

    Time is cut into blocks of ``SLICES`` slides. A user has one row per block,
    whose bits say in which slides they were active, those of the next block
    included that windows starting in this one reach. So a user is never copied
    into every window.
    """
    n = size_us // slide_us
    if size_us % slide_us or n > SLICES:
        raise ValueError(f"size needs to be a multiple of slide, at most {SLICES} times as long")
    width = SLICES * slide_us
    block = floor_to(F.col(ts), width)
    slot = F.call_function("div", F.pmod(F.unix_micros(ts), F.lit(width)), F.lit(slide_us)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot)
    own = F.struct(block.alias("block"), bit.alias("bits"))
    before = F.struct(plus(block, -width).alias("block"), F.shiftleft(bit, SLICES).alias("bits"))
    seen = F.explode(F.when(slot < n - 1, F.array(own, before)).otherwise(F.array(own)))
    active = df.select(user, seen.alias("s")).groupBy(user, "s.block").agg(F.bit_or("s.bits").alias("bits"))
    reach = (1 << n) - 1
    counts = active.groupBy("block").agg(*[
        F.count_if(F.col("bits").bitwiseAND(F.lit(reach << k)) != 0).alias(f"_{k}") for k in range(SLICES)])
    return counts.select("block", F.posexplode(F.array(*[f"_{k}" for k in range(SLICES)])).alias("k", "uv")).where(
        "uv > 0").select(F.timestamp_micros(F.unix_micros("block") + F.col("k") * F.lit(slide_us)).alias("window_start"), "uv")


def gapped_windows(df: DataFrame, ts: str, size_us: int, slide_us: int) -> DataFrame:
    """Windows [start, start + size) starting every ``slide`` > ``size``.

    Rows between two windows belong to none and are dropped; a row belongs
    to at most one window, so no expansion is needed.
    """
    start = floor_to(F.col(ts), slide_us)
    return (df.withColumn("window_start", start)
              .where(F.unix_micros(F.col(ts)) - F.unix_micros(F.col("window_start"))
                     < F.lit(size_us))
              .withColumn("window_end", plus(F.col("window_start"), size_us)))


def sessions(df: DataFrame, key: str, ts: str, tiebreak: str, gap_us: int,
             chunk_us: int) -> DataFrame:
    """Sessions per key: maximal runs in which each next ``ts`` is at most
    ``gap`` after the previous one. Returns key, session_start, session_end
    (last ts + gap) and cnt.

    One ordered scan gives each row its position and previous time; a row
    more than ``gap`` after its predecessor starts a session. Session sizes
    then follow from the positions of consecutive starts, so only the start
    rows (one per session) are ranked per key.
    """
    scanned = ordered_scan(
        df.select(key, ts, tiebreak), [key], [F.col(ts), F.col(tiebreak)],
        bucket_id(F.col(ts), chunk_us), position="_n", previous=[ts],
    )
    prev = F.col("prev_" + ts)
    starts = scanned.where(
        prev.isNull()
        | (F.unix_micros(F.col(ts)) - F.unix_micros(prev) > F.lit(gap_us))
    )
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("_total"),
                                 F.max(ts).alias("_last"))
    w = Window.partitionBy(key).orderBy(F.col(ts))
    starts = (starts
              .withColumn("_next_n", F.lead("_n").over(w))
              .withColumn("_next_prev", F.lead(prev).over(w))
              .join(totals, on=key))
    return starts.select(
        key,
        F.col(ts).alias("session_start"),
        plus(F.coalesce(F.col("_next_prev"), F.col("_last")), gap_us).alias("session_end"),
        (F.coalesce(F.col("_next_n"), F.col("_total") + 1) - F.col("_n")).alias("cnt"),
    )
