"""Row transforms: projections, filters, fan-out, routing and partitioning.

All are narrow (no shuffle) except the two layout operators, which place
rows into an exact number of partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fields_to_rows(df: DataFrame, id_col: str, fields: Sequence[str],
                   pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per listed field, in order: (id, position, value)."""
    return df.select(id_col, F.posexplode(F.array(*[F.col(f) for f in fields]))
                     .alias(pos, value))


def marker_or(user_col: str, user: str, otherwise: str) -> Column:
    """``user + 'clicks' + user`` for one named user, else another column."""
    return F.when(F.col(user_col) == F.lit(user),
                  F.concat(F.col(user_col), F.lit("clicks"), F.col(user_col))
                  ).otherwise(F.col(otherwise))


def route(col: Column, names: Sequence[str], default: str = "main") -> Column:
    """Name of the first exactly matching value in ``names``, else ``default``.
    A null never matches."""
    expr = None
    for name in names:
        cond = col == F.lit(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


class TaskResource:
    """A per-task resource opened before a task's first row and closed after
    its last: the place for a client, a model or a connection."""

    def __init__(self) -> None:
        self.opened = False
        self.rows = 0

    def open(self) -> None:
        self.opened = True

    def close(self) -> None:
        self.opened = False


def url_lengths_in_tasks(df: DataFrame, id_col: str = "event_id",
                         url_col: str = "url") -> DataFrame:
    """Length of each URL in code points, computed in Arrow batches with a
    set-up before and a tear-down after each task's rows."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = TaskResource()
        resource.open()
        try:
            for pdf in batches:
                resource.rows += len(pdf)
                yield pd.DataFrame({
                    id_col: pdf[id_col],
                    "url_length": pdf[url_col].str.len().astype("Int32"),
                })
        finally:
            resource.close()

    return df.select(id_col, url_col).mapInPandas(
        per_task, f"{id_col} long, url_length int")


def place_in_partitions(df: DataFrame, n: int, partition_id: Column) -> DataFrame:
    """Lay ``df`` out in exactly ``n`` partitions, each row in the partition
    ``partition_id`` names (0 <= id < n)."""
    return df.repartitionById(n, partition_id)


def rebalance_exact(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over ``n`` partitions whose sizes differ by at most one.

    Each row gets a global index: its position inside its input partition
    plus the row count of all earlier input partitions (a table with one row
    per input partition). Row ``i`` of ``total`` then goes to partition
    ``i * n div total``. Neighbours thus stay together and are shuffled in
    compressed blocks, since one task reads a whole n-th of the table.
    """
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_rid"), 33))
    tagged = tagged.withColumn("_local", F.col("_rid") - F.shiftleft(F.col("_part"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    up_to_here = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select("_part", (F.sum("_size").over(up_to_here) - F.col("_size")).alias("_offset"),
                         F.sum("_size").over(Window.partitionBy()).alias("_total"))
    indexed = tagged.join(F.broadcast(sizes), "_part")
    placed = indexed.withColumn("_target", F.expr(f"CAST((_offset + _local) * {n} DIV _total AS INT)"))
    placed = placed.drop("_rid", "_part", "_local", "_offset", "_total")
    blocks = placed.mapInArrow(_pack_rows, "_target int, _rows binary")
    return blocks.repartitionById(n, F.col("_target")).select("_rows").mapInArrow(_unpack_rows, df.schema)


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One compressed block for each run of rows with the same last column."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        rows = batch.select(range(batch.num_columns - 1))
        runs = pc.run_end_encode(batch.column(batch.num_columns - 1))
        start = 0
        for target, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            block = pa.BufferOutputStream()
            with pa.ipc.new_stream(block, rows.schema, options=options) as writer:
                writer.write_batch(rows.slice(start, end - start))
            yield pa.RecordBatch.from_pydict(
                {"_target": pa.array([target], pa.int32()), "_rows": [block.getvalue().to_pybytes()]})
            start = end


def _unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of compressed blocks, block by block."""
    for batch in batches:
        for block in batch.column(0):
            with pa.ipc.open_stream(block.as_buffer()) as reader:
                yield from reader


def evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that filters and later columns read. Spark would
    otherwise work it out anew for each of them; a generator keeps it apart."""
    return (df.withColumn(f"_{name}", value).withColumn(name, F.explode(F.array(f"_{name}"))).drop(f"_{name}"))
