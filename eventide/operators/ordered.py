"""Ordered scans per key that stay parallel when one key is huge.

Many click results depend on the order in which rows arrived: a user's
running count, the previous click, the greatest event time seen so far.
``Window.partitionBy(user).orderBy(...)`` computes them but sends all rows
of a user to one task, and a single user may hold a third of the data.

``ordered_scan`` splits every key's ordered rows into *chunks*: a column
that never decreases along the order, such as the arrival minute. It then

1. computes local results inside each (key, chunk) with a window function,
   so a task only holds one chunk of one key;
2. summarises each (key, chunk) in one row (row count, maximum, last row);
3. runs the carry-over (sums, maxima and last rows of all earlier chunks)
   over that summary, whose size is bounded by the number of chunks rather
   than by the number of rows;
4. joins the carry-over back on (key, chunk) and combines.

With ``super_chunk`` the summary is itself split in two levels, for orders
(such as document ids) whose chunk count grows with the data.

``keys`` may be empty for a scan over the whole table in one global order;
then the carry-over runs in one task over the chunk summary (one row per
arrival second, say), or with ``super_chunk`` per super-chunk and then over
one row per super-chunk (per hour), which keeps that task small for any
time span.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

_CH = "_os_chunk"
_SUP = "_os_super"
_RN = "_os_rn"
_PREV = "_os_prev"
_LAST = "_os_last"
_PLAST = "_os_plast"

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow


def _window(partition: Sequence[str], order: Sequence[Column | str]):
    if partition:
        return Window.partitionBy(*partition).orderBy(*order)
    return Window.orderBy(*order)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    *,
    position: str | None = None,
    counts: dict[str, Column] | None = None,
    previous: Sequence[str] = (),
    prev_prefix: str = "prev_",
    maxes: dict[str, tuple[Column, bool]] | None = None,
    super_chunk: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ordered-scan columns to ``df``.

    ``keys``      columns scanned separately (rows with equal keys); must not
                  be null; wrap a nullable key in ``struct`` first.
    ``order``     total order of a key's rows (ties only between equal rows).
    ``chunk``     column that never decreases along ``order`` within a key.
    ``position``  name of a 1-based running row number.
    ``counts``    name -> condition: running count of rows meeting it,
                  this row included.
    ``previous``  columns of the previous row, added as ``prev_prefix+col``;
                  null for a key's first row.
    ``maxes``     name -> (value, exclusive): running maximum of ``value``,
                  over earlier rows only when ``exclusive``.
    """
    keys = list(keys)
    counts = dict(counts or {})
    maxes = dict(maxes or {})
    if position:
        counts[position] = F.lit(True)

    work = df.withColumn(_CH, chunk)
    local = _window(keys + [_CH], order)
    running = local.rowsBetween(UNBOUNDED, CURRENT)
    before = local.rowsBetween(UNBOUNDED, -1)

    cnt_cols = {n: f"_os_c_{i}" for i, n in enumerate(counts)}
    max_cols = {n: f"_os_m_{i}" for i, n in enumerate(maxes)}
    flag_cols = {n: f"_os_f_{i}" for i, n in enumerate(counts)}
    val_cols = {n: f"_os_v_{i}" for i, n in enumerate(maxes)}
    prev_cols = {c: f"{_PREV}_{i}" for i, c in enumerate(previous)}

    for name, cond in counts.items():
        work = work.withColumn(flag_cols[name], F.when(cond, 1).otherwise(0).cast("long"))
    for name, (value, _) in maxes.items():
        work = work.withColumn(val_cols[name], value)

    for name in counts:
        work = work.withColumn(cnt_cols[name], F.sum(flag_cols[name]).over(running))
    for name, (_, exclusive) in maxes.items():
        frame = before if exclusive else running
        work = work.withColumn(max_cols[name], F.max(val_cols[name]).over(frame))
    # Column by column: a struct of them would be shuffled beside the columns.
    for name, col in prev_cols.items():
        work = work.withColumn(col, F.lag(name).over(local))
    if previous:
        work = work.withColumn(_RN, F.row_number().over(local))

    # One summary row per (key, chunk).
    aggs = [F.sum(flag_cols[n]).alias(f"_os_sc_{i}") for i, n in enumerate(counts)]
    aggs += [F.max(val_cols[n]).alias(f"_os_sm_{i}") for i, n in enumerate(maxes)]
    if previous:
        aggs.append(F.max_by(F.struct(*previous), F.struct(*order)).alias(_LAST))
    if not aggs:
        return work.drop(_CH)
    summary = work.groupBy(*keys, _CH).agg(*aggs)
    if super_chunk is not None:  # read by both levels of the carry-over
        summary = cut_lineage(summary)

    carried = _carry(summary, keys, counts, maxes, bool(previous), super_chunk)
    joined = work.join(carried, on=keys + [_CH], how="inner")

    out = joined
    for i, name in enumerate(counts):
        out = out.withColumn(name, F.col(cnt_cols[name]) + F.col(f"_os_oc_{i}"))
    for i, name in enumerate(maxes):
        out = out.withColumn(name, F.greatest(F.col(max_cols[name]), F.col(f"_os_om_{i}")))
    for name, col in prev_cols.items():
        last = F.col(_PLAST).getField(name)  # of the chunk before
        out = out.withColumn(prev_prefix + name, F.when(F.col(_RN) == 1, last).otherwise(F.col(col)))
    drop = [c for c in out.columns if c.startswith("_os_")]
    return out.drop(*drop)


def _carry(summary, keys, counts, maxes, with_last, super_chunk):
    """Per (key, chunk): totals of all earlier chunks of the key."""
    n_c, n_m = len(counts), len(maxes)

    def level(frame_df, part, order_col, suffix):
        w = _window(part, [order_col]).rowsBetween(UNBOUNDED, -1)
        res = frame_df
        for i in range(n_c):
            res = res.withColumn(f"_os_oc{suffix}_{i}",
                                 F.coalesce(F.sum(f"_os_sc_{i}").over(w), F.lit(0)))
        for i in range(n_m):
            res = res.withColumn(f"_os_om{suffix}_{i}", F.max(f"_os_sm_{i}").over(w))
        if with_last:
            res = res.withColumn(f"{_PLAST}{suffix}", F.lag(_LAST).over(_window(part, [order_col])))
        return res

    if super_chunk is None:
        res = level(summary, keys, _CH, "")
        keep = keys + [_CH] + [f"_os_oc_{i}" for i in range(n_c)]
        keep += [f"_os_om_{i}" for i in range(n_m)]
        if with_last:
            keep.append(_PLAST)
        return res.select(*keep)

    s1 = summary.withColumn(_SUP, super_chunk(F.col(_CH)))
    s1 = level(s1, keys + [_SUP], _CH, "1")
    aggs = [F.sum(f"_os_sc_{i}").alias(f"_os_sc_{i}") for i in range(n_c)]
    aggs += [F.max(f"_os_sm_{i}").alias(f"_os_sm_{i}") for i in range(n_m)]
    if with_last:
        aggs.append(F.max_by(_LAST, _CH).alias(_LAST))
    s2 = summary.withColumn(_SUP, super_chunk(F.col(_CH))).groupBy(*keys, _SUP).agg(*aggs)
    s2 = level(s2, keys, _SUP, "2")
    keep2 = keys + [_SUP] + [f"_os_oc2_{i}" for i in range(n_c)]
    keep2 += [f"_os_om2_{i}" for i in range(n_m)]
    if with_last:
        keep2.append(f"{_PLAST}2")
    res = s1.join(s2.select(*keep2), on=keys + [_SUP], how="inner")
    cols = list(keys) + [_CH]
    for i in range(n_c):
        cols.append((F.col(f"_os_oc1_{i}") + F.col(f"_os_oc2_{i}")).alias(f"_os_oc_{i}"))
    for i in range(n_m):
        cols.append(F.greatest(F.col(f"_os_om1_{i}"), F.col(f"_os_om2_{i}")).alias(f"_os_om_{i}"))
    if with_last:
        cols.append(F.coalesce(F.col(f"{_PLAST}1"), F.col(f"{_PLAST}2")).alias(_PLAST))
    return res.select(*cols)
