"""Shared inputs and ordering conventions of the click queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import bucket_id, micros
from eventide.sources.tables import read_table

# Chunk widths of ordered scans. A user's arrival-ordered rows are scanned
# per arrival minute; a scan over all rows in one global order works per
# arrival second. Both bound the rows a task holds by time, not by key size.
USER_CHUNK_US = micros(1, "min")
GLOBAL_CHUNK_US = micros(1, "s")


def seconds_to_hours(second_chunk: Column) -> Column:
    """Second level of a global scan: arrival seconds grouped by hour, so the
    one-task carry-over runs over hours, not seconds."""
    return F.floor(second_chunk / 3600)


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed click stream (page_events)."""
    return read_table(spark, data_dir, "page_events")


def arrival_order() -> list[Column]:
    """Arrival order of page_events rows."""
    return [F.col("arrival_ts"), F.col("event_id")]


def arrival_chunk(width_us: int = USER_CHUNK_US) -> Column:
    return bucket_id(F.col("arrival_ts"), width_us)
