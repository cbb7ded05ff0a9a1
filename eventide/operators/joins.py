"""Event-time joins: window join, interval join, window co-group,
reconciliation of two record streams, and as-of rule lookup.

Joins on a user alone would send a very active user to one task. Every join
here adds an event-time bucket to the key (the window itself, or a bucket
of the interval length), so the work of one user spreads over as many
tasks as its time span needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, floor_to, plus


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size_us: int) -> DataFrame:
    """Inner join of rows sharing a key and an epoch-aligned window of
    ``size_us``; adds ``window_start``. Windows with one side give nothing."""
    lw = left.withColumn("window_start", floor_to(F.col(left_ts), size_us))
    rw = right.withColumn("window_start", floor_to(F.col(right_ts), size_us))
    return lw.join(rw, on=[key, "window_start"], how="inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str,
                  right_ts: str, lower_us: int, upper_us: int) -> DataFrame:
    """Pair each left row with the right rows of the same key whose time
    lies in [left_ts + lower, left_ts + upper], both bounds inclusive.

    Right rows are bucketed by ``upper - lower``; each left row is copied to
    the (at most two) buckets its interval touches. The equi-join runs on
    (bucket, key) and the exact bounds are checked after it. The bucket comes
    first, as both sides are sorted by it then: few rows share a bucket, and
    numbers compare faster than keys. Rows stored by time are nearly in order.
    """
    width = max(upper_us - lower_us, 1)
    lo = F.unix_micros(F.col(left_ts)) + F.lit(lower_us)
    hi = F.unix_micros(F.col(left_ts)) + F.lit(upper_us)
    lb = left.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(lo / width).cast("long"),
                                        F.floor(hi / width).cast("long"))))
    rb = right.withColumn("_bucket", bucket_id(F.col(right_ts), width))
    joined = lb.join(rb, on=["_bucket", key], how="inner")
    r_us = F.unix_micros(F.col(right_ts))
    return joined.where((r_us >= lo) & (r_us <= hi)).drop("_bucket")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, size_us: int,
                   left_ts: str, left_sort: Sequence[str], left_value: str, left_out: str,
                   right_ts: str, right_sort: Sequence[str], right_value: str,
                   right_out: str) -> DataFrame:
    """Per key and window, the sorted value lists of both sides; a side with
    no rows gives an empty list."""
    def item(df: DataFrame, sort: Sequence[str], value: str):
        return F.struct(*[F.col(c) for c in sort], F.col(value).alias("v"))

    lt = left.select(F.col(key), floor_to(F.col(left_ts), size_us).alias("window_start"),
                     item(left, left_sort, left_value).alias("_litem"))
    rt = right.select(F.col(key), floor_to(F.col(right_ts), size_us).alias("window_start"),
                      item(right, right_sort, right_value).alias("_ritem"))
    both = lt.unionByName(rt, allowMissingColumns=True)
    grouped = both.groupBy(key, "window_start").agg(
        F.sort_array(F.collect_list("_litem")).alias("_l"),
        F.sort_array(F.collect_list("_ritem")).alias("_r"))
    return grouped.select(
        key, "window_start", plus(F.col("window_start"), size_us).alias("window_end"),
        F.col("_l.v").alias(left_out), F.col("_r.v").alias(right_out))


def reconcile(first: DataFrame, second: DataFrame, key: str, ts: str,
              second_wait_us: int, first_wait_us: int,
              first_name: str, second_name: str) -> DataFrame:
    """Reconcile two record streams per key.

    Each side is reduced to its earliest row per key. A pair matches when
    ``first_ts - first_wait <= second_ts <= first_ts + second_wait``: the
    first side waits ``second_wait`` for the second, the second waits
    ``first_wait`` for the first. Unmatched rows on either side are kept, so
    a pair too far apart gives one unmatched row per side.
    """
    a = first.groupBy(key).agg(F.min(ts).alias(first_name))
    b = second.groupBy(key).agg(F.min(ts).alias(second_name))
    a_us, b_us = F.unix_micros(a[first_name]), F.unix_micros(b[second_name])
    cond = ((a[key] == b[key])
            & (b_us >= a_us - F.lit(first_wait_us))
            & (b_us <= a_us + F.lit(second_wait_us)))
    joined = a.join(b, cond, "full_outer")
    return joined.select(F.coalesce(a[key], b[key]).alias(key),
                         a[first_name], b[second_name])


def active_version(rules: DataFrame, valid_from: str, rule_id: str) -> DataFrame:
    """Validity range [valid_from, valid_to) of each rule version: a version
    is active until the next one (by valid_from, then rule_id) starts. A
    version followed by one with the same valid_from is never active."""
    w = Window.orderBy(F.col(valid_from), F.col(rule_id))
    return rules.withColumn("valid_to", F.lead(valid_from).over(w))


def as_of_rule_join(events: DataFrame, rules: DataFrame, event_ts: str,
                    equi: Sequence[tuple[str, str]], broadcast_limit: int) -> DataFrame:
    """Join events with the rule version active at ``event_ts``.

    The versioned rule table is broadcast only after checking that it holds
    at most ``broadcast_limit`` rows; a larger table is joined by day
    buckets instead, each version copied to the days it spans.
    """
    conds: list[Column] = [F.col(f"e.{e}") == F.col(f"r.{r}") for e, r in equi]
    in_range = ((F.col(f"e.{event_ts}") >= F.col("r.valid_from"))
                & (F.col("r.valid_to").isNull()
                   | (F.col(f"e.{event_ts}") < F.col("r.valid_to"))))
    small = rules.limit(broadcast_limit + 1).count() <= broadcast_limit
    if small:
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        return events.alias("e").join(F.broadcast(rules.alias("r")), cond & in_range)
    day = 86_400_000_000
    last = events.agg(F.max(event_ts)).first()[0]
    spread = rules.withColumn(
        "_day", F.explode(F.sequence(
            bucket_id(F.col("valid_from"), day),
            bucket_id(F.greatest(F.col("valid_from"),
                                 F.coalesce(F.col("valid_to"), F.lit(last))), day))))
    ev = events.withColumn("_day", bucket_id(F.col(event_ts), day))
    cond = F.col("e._day") == F.col("r._day")
    for c in conds:
        cond = cond & c
    return ev.alias("e").join(spread.alias("r"), cond & in_range).drop("_day")
