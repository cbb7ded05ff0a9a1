"""Top-N per group.

In batch, ``row_number`` over a per-group window with a ``<= n`` filter is
planned by Spark as a ``WindowGroupLimit`` below the shuffle, so each task
forwards at most ``n`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: Sequence[str], score: str, item: str, n: int,
          rank: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group, by ``score`` descending, ties by ``item``
    ascending (code-point order)."""
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col(item).asc())
    return (df.withColumn(rank, F.row_number().over(w))
              .where(F.col(rank) <= n))
