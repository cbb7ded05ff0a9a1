"""Connected components of a graph held in a DataFrame, and its small cousin
for the links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the lowest one reachable over the links
    between ``a[i]`` and ``b[i]``, itself included."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        lower = low.copy()
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        lower = lower[lower]
        if np.array_equal(lower, low):
            return low
        low = lower


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has the long columns ``node`` and ``parent`` with parent < node;
    repeats don't matter. Returns (node, component) for each node that is the
    larger end of a link. Smallest nodes and nodes without links are absent.

    Each turn gives a node its least parent, passes its other parents on to
    that one, and then replaces the parent by the parent's own. It ends when
    all nodes point at the smallest of their component. Rows are only ever
    grouped by the larger node, so a node with very many links costs no task
    more than its fair share; the look-up of a common parent is a join that
    adaptive execution can split.
    """
    links = cut_lineage(links.select("node", "parent").distinct())
    while True:
        least = cut_lineage(links.groupBy("node").agg(F.min("parent").alias("parent")))
        others = (links.join(least.withColumnRenamed("parent", "least"), "node")
                  .where("parent != least")
                  .select(F.col("parent").alias("node"), F.col("least").alias("parent"),
                          F.lit(True).alias("moved")))
        above = least.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        raised = (least.join(above, "parent", "left")
                  .select("node", F.coalesce("above", "parent").alias("parent"),
                          F.col("above").isNotNull().alias("moved")))
        links = cut_lineage(raised.unionByName(others).groupBy("node", "parent")
                            .agg(F.max("moved").alias("moved")))
        if not links.agg(F.max("moved")).first()[0]:
            return links.select("node", F.col("parent").alias("component"))
