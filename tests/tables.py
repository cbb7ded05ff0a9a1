"""Build small input tables for a test in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from eventide.sources.tables import SCHEMAS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ms(value: int) -> dt.datetime:
    """An instant given in epoch milliseconds."""
    return EPOCH + dt.timedelta(milliseconds=value)


def make_tables(spark, **tables: list[tuple]) -> str:
    """Write each named table (rows as tuples in schema order) as parquet
    into a new folder and return the folder."""
    folder = tempfile.mkdtemp(prefix="eventide-tables-")
    for name in SCHEMAS:
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def clicks(rows: list[tuple[str, str, int]]) -> list[tuple]:
    """page_events rows from (user, url, ts_ms); the listed order is the
    arrival order and event ids count from 1."""
    return [(i + 1, u, url, ms(t), ms(1_000_000 + i)) for i, (u, url, t) in enumerate(rows)]
