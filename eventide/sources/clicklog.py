"""Parse raw ``user, url, epoch_ms`` click log lines into typed clicks.

A line is cut at every comma. It needs at least three fields; fields after
the third are ignored. Each of the first three is trimmed of leading and
trailing characters at or below U+0020 (Java's ``String.trim``), and the
third must then be an optional sign and ASCII digits that fit a signed
64-bit integer and a TIMESTAMP in microseconds. Anything else is a reject,
kept unchanged for the quarantine. Parsing is pure column expressions, so
it runs inside whole-stage code generation on batch and stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.transforms import evaluated_once

# Largest |epoch ms| whose microseconds still fit in a signed 64-bit integer.
MAX_ABS_MS = 9_223_372_036_854_775
_CTL_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters with code point <= U+0020."""
    return F.regexp_replace(col, _CTL_TRIM, "")


def parse_click_line(value: Column) -> Column:
    """A struct (ok, user_id, url, ts) for one raw line."""
    parts = F.split(value, ",", -1)
    enough = F.size(parts) >= 3
    user = java_trim(F.try_element_at(parts, F.lit(1)))
    url = java_trim(F.try_element_at(parts, F.lit(2)))
    raw_ms = java_trim(F.try_element_at(parts, F.lit(3)))
    well_formed = F.coalesce(F.regexp_like(raw_ms, F.lit(_INTEGER)), F.lit(False))
    ms = F.when(well_formed, raw_ms.try_cast("long"))
    in_range = ms.between(-MAX_ABS_MS, MAX_ABS_MS)
    ok = F.coalesce(enough & in_range, F.lit(False))
    ts = F.when(ok, F.timestamp_millis(F.when(ok, ms)))
    return F.struct(ok.alias("ok"), F.when(ok, user).alias("user_id"),
                    F.when(ok, url).alias("url"), ts.alias("ts"))


def parse_click_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parse result as column ``_p`` (ok, user_id, url, ts)."""
    return evaluated_once(lines, "_p", parse_click_line(F.col(value_col)))


def accepted_clicks(parsed: DataFrame, id_col: str = "line_id",
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed clicks of the lines that parsed."""
    return parsed.where(F.col("_p.ok")).select(
        id_col, F.col("_p.user_id").alias("user_id"), F.col("_p.url").alias("url"),
        F.col("_p.ts").alias("ts"), *extra)


def rejected_lines(parsed: DataFrame, id_col: str = "line_id",
                   value_col: str = "value") -> DataFrame:
    """The lines that did not parse, unchanged, for the quarantine."""
    return parsed.where(~F.col("_p.ok")).select(id_col, value_col)
