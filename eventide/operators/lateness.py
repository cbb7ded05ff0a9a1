"""Late-data labelling against a bounded-out-of-orderness watermark.

The watermark a row meets is the greatest event time among rows that
arrived strictly before it, minus the delay, as if the watermark advanced
after every row. Against the row's window end, a row is

- ``on_time`` when there is no watermark yet or it is before the end,
- ``late`` when the watermark has passed the end by less than the allowed
  lateness (the window fires again with the row counted),
- ``too_late`` otherwise (routed to a side output).

The prefix maximum runs as a global ``ordered_scan`` in arrival-second
chunks: each chunk is scanned in its own task, and the carry-over runs per
hour over second summaries, then once over hour summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, floor_to, plus
from eventide.operators.ordered import ordered_scan

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def label_rows(df: DataFrame, ts: str, order: Sequence[Column], arrival: Column,
               chunk_us: int, delay_us: int, window_us: int, lateness_us: int,
               previous: Sequence[str] = (), super_chunk=None, seen_us: int | None = None) -> DataFrame:
    """Add ``watermark``, ``window_start``, ``window_end`` and ``label``.

    ``seen_us`` is the greatest event time of rows that came before all of
    ``df``, if ``df`` is a later part of a stream."""
    scanned = ordered_scan(df, [], order, bucket_id(arrival, chunk_us),
                           maxes={"_seen": (F.col(ts), True)}, previous=previous,
                           super_chunk=super_chunk)
    if seen_us is not None:
        scanned = scanned.withColumn("_seen", F.greatest("_seen", F.timestamp_micros(F.lit(seen_us))))
    wm = F.unix_micros("_seen") - F.lit(delay_us)
    end = F.unix_micros(plus(floor_to(F.col(ts), window_us), window_us))
    label = (F.when(F.col("_seen").isNull() | (wm < end), F.lit(ON_TIME))
              .when(wm < end + F.lit(lateness_us), F.lit(LATE))
              .otherwise(F.lit(TOO_LATE)))
    return (scanned
            .withColumn("watermark", F.timestamp_micros(wm))
            .withColumn("window_start", floor_to(F.col(ts), window_us))
            .withColumn("window_end", plus(F.col("window_start"), window_us))
            .withColumn("label", label)
            .drop("_seen"))


def counts_with_lateness(labelled: DataFrame, key: str) -> DataFrame:
    """Final count per key and window of the rows that are not too late."""
    return (labelled.where(F.col(key).isNotNull() & (F.col("label") != TOO_LATE))
                    .groupBy(key, "window_start", "window_end")
                    .agg(F.count(F.lit(1)).alias("cnt")))


def too_late_rows(labelled: DataFrame) -> DataFrame:
    """The side output: rows past the allowed lateness."""
    return labelled.where(F.col("label") == TOO_LATE)


def window_firings(labelled: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Trace of window results under allowed lateness.

    A window fires once when the watermark passes its end, with its on-time
    rows, and once more per late row, the count rising by one each time. A
    window whose rows are all late starts at the first late row. The rows of
    one key and window are numbered together; its first row stands for the
    first firing.
    """
    rows = labelled.where(F.col(key).isNotNull() & (F.col("label") != TOO_LATE))
    window = Window.partitionBy(key, "window_start")
    so_far = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    late = F.col("label") == LATE
    counted = rows.select(
        key, "window_start", late.alias("_late"), F.row_number().over(window.orderBy(*order)).alias("_row"),
        F.count_if(~late).over(window).alias("_on"), F.count_if(late).over(so_far).alias("_j"))

    def firing(number: Column, count: Column) -> Column:
        return F.struct(number.cast("long").alias("fire_no"), count.cast("long").alias("cnt"))

    fired = F.array(
        F.when((F.col("_row") == 1) & (F.col("_on") > 0), firing(F.lit(1), F.col("_on"))),
        F.when(F.col("_late"), firing(F.col("_j") + (F.col("_on") > 0).cast("int"), F.col("_on") + F.col("_j"))))
    return (counted.select(key, "window_start", F.explode(fired).alias("_f"))
            .where(F.col("_f").isNotNull()).select(key, "window_start", "_f.*"))
