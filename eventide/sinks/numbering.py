"""Numbering rows for delivery in small groups, by their content alone.

A group's name must be the same when a job is run again, on however many cores
and whatever the files' layout, or a target that knows the name would store
rows twice or leave rows out. Rows are therefore dealt to a fixed number of
writers by a hash, sorted, and numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WRITERS = 256


def number_groups(df: DataFrame, key: str, columns: Sequence[str], size: int,
                  prefix: str, name: str, writers: int = WRITERS) -> DataFrame:
    """Add ``name``: prefix, writer and number of the group that carries a row.

    All groups of a writer but its last hold ``size`` rows. ``columns`` tell
    rows with the same ``key`` apart; equal rows may change places.
    """
    writer = F.pmod(F.xxhash64(key), F.lit(writers))
    order = Window.partitionBy("_writer").orderBy(key, *columns)
    number = F.call_function("div", F.row_number().over(order) - 1, F.lit(size))
    return (df.withColumn("_writer", writer)
            .withColumn(name, F.concat_ws("-", F.lit(prefix), F.col("_writer").cast("string"),
                                          number.cast("string")))
            .drop("_writer"))
