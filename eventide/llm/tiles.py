"""Comparing the members of groups of any size in tasks of bounded size.

A group is divided into tiles by a hash of the member. Each pair of tiles,
also a tile with itself, is one unit of work, so every pair of members meets
and no task holds a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = ["bucket", "tile_a", "tile_b"]


def tile_pairs(members: DataFrame, node: str, tiles) -> DataFrame:
    """Repeat each member for every pair of tiles that its own tile is in.

    ``tiles`` is the number of tiles of the member's ``bucket``. Adds ``tile``,
    ``tile_a`` and ``tile_b`` with tile_a <= tile_b, and brings the rows of a
    unit together, sorted by ``node``.
    """
    return (members.withColumn("tiles", F.greatest(F.lit(1), F.ceil(tiles)).cast("int"))
            .withColumn("tile", F.pmod(F.hash(node), "tiles").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("tile_a", F.least("tile", "other"))
            .withColumn("tile_b", F.greatest("tile", "other"))
            .drop("tiles", "other")
            .repartition(*UNIT).sortWithinPartitions(*UNIT, node))


def whole_units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same sorted rows, in frames that cut no unit in two."""
    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if held.empty:
            continue
        open_unit = (held[UNIT] == held[UNIT].iloc[-1]).all(axis=1).to_numpy()
        ready = len(held) - int(open_unit.sum())
        if ready:
            yield held.iloc[:ready].reset_index(drop=True)
            held = held.iloc[ready:].reset_index(drop=True)
    if held is not None and len(held):
        yield held
