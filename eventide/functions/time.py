"""Event-time arithmetic as Spark column expressions.

All results are independent of the session time zone: windows are aligned
to the Unix epoch in UTC, days are UTC calendar dates, and text forms of
times are built from epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000,
          "d": 86_400_000_000}


def micros(amount: float, unit: str = "s") -> int:
    """A duration in microseconds, e.g. ``micros(10)`` for ten seconds."""
    return int(amount * MICROS[unit])


def floor_div(value: Column, by: int) -> Column:
    """``value`` divided by ``by`` and rounded down, in whole numbers only:
    far times have more digits than a double holds."""
    below = F.when((value < 0) & (value % by != 0), 1).otherwise(0)
    return F.call_function("div", value, F.lit(by)) - below


def us_to_ts(col: Column) -> Column:
    """Epoch microseconds to TIMESTAMP."""
    return F.timestamp_micros(col)


def floor_to(ts: Column, width_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` holding ``ts``; null
    if the bucket starts before the range of TIMESTAMP."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(
        F.try_subtract(us, F.pmod(F.pmod(us, F.lit(width_us)) - F.lit(offset_us), F.lit(width_us))))


def bucket_id(ts: Column, width_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` holding ``ts``."""
    return floor_div(F.unix_micros(ts), width_us)


def plus(ts: Column, delta_us: int) -> Column:
    """``ts`` shifted by a number of microseconds; null if that leaves the
    range of TIMESTAMP."""
    return F.timestamp_micros(F.try_add(F.unix_micros(ts), F.lit(delta_us)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts), MICROS["d"]).cast("int")
    )


def epoch_ms_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.F`` in UTC: milliseconds as three digits with
    trailing zeros removed, one digit kept at least (``...:10.0``,
    ``...:47.1``, ``...:47.009``)."""
    ms = floor_div(F.unix_micros(ts), 1000)
    day = floor_div(ms, 86_400_000)
    in_day = ms - day * F.lit(86_400_000)
    hh = floor_div(in_day, 3_600_000)
    mm = floor_div(in_day % 3_600_000, 60_000)
    ss = floor_div(in_day % 60_000, 1000)
    frac = F.lpad(F.pmod(in_day, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(frac, "(?<=.)0+$", "")
    date_txt = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat(
        date_txt, F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"), F.lit("."), frac,
    )
