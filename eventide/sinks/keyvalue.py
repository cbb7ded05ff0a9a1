"""Upserts into key-value hashes and wide-column tables.

Both shape the final cell values in Spark first (one value per field or
cell, chosen by an aggregate with a map-side step), so a store receives at
most one write per key per batch, and writing the same batch again sets
the same values: the writes are idempotent under replay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HashClient = Callable[[str, list[tuple[str, str]]], None]


def latest_values(df: DataFrame, key: str, value: str, order: Sequence[Column],
                  hash_name: str) -> DataFrame:
    """(hash, field, value): the value of each key's last row in ``order``;
    rows with a null key or value are skipped."""
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return (rows.groupBy(key)
                .agg(F.max_by(F.col(value), F.struct(*order)).alias(value))
                .select(F.lit(hash_name).alias("hash"), key, value))


def put_hash(fields: DataFrame, client_factory: Callable[[], HashClient],
             key: str, value: str, chunk: int = 500) -> None:
    """HSET the (field, value) pairs of each task in chunks of ``chunk``."""
    def per_task(rows: Iterable) -> None:
        client = client_factory()
        batch: list[tuple[str, str]] = []
        name = None
        for row in rows:
            name = row["hash"]
            batch.append((row[key], row[value]))
            if len(batch) >= chunk:
                client(name, batch)
                batch = []
        if batch:
            client(name, batch)

    fields.foreachPartition(per_task)


def wide_cells(df: DataFrame, value: str, row_key: str = "rowkey",
               family: str = "info", cell_value: str = "1") -> DataFrame:
    """One cell per distinct non-null value: (row_key, family, qualifier =
    value, value = cell_value). Puts of the same cell overwrite each other,
    so only distinct qualifiers matter."""
    return (df.where(F.col(value).isNotNull()).select(F.col(value).alias("qualifier"))
              .distinct()
              .select(F.lit(row_key).alias("row_key"), F.lit(family).alias("family"),
                      "qualifier", F.lit(cell_value).alias("value")))
