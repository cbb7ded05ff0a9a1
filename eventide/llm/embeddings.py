"""Near-duplicate embeddings by quantised tile products with error bounds.

Vectors are filed under the signs of their products with random directions,
in as many independent tables as it takes for a pair at the threshold to meet
in one of them with a probability of 1 - MISSED; the number of signs grows with the
table, so the work grows little faster than the number of vectors. Inside a
bucket, tiles of vectors are multiplied as 8-bit whole numbers. Each vector
carries the length of what rounding took from it, which bounds the error of
every product. Pairs that the bound decides are done; only those within the
bound of the threshold are worked out again in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, lowest_linked
from eventide.llm.tiles import UNIT, tile_pairs, whole_units
from eventide.session import cut_lineage

MISSED = 1e-4
BUCKET_ROWS = 2000
TILE_ROWS = 1000
EXACT_SUMS = 1024  # so many products of two 8-bit numbers are exact in float32
PAIRS_AT_ONCE = 50_000
ROUNDING = 1e-6
SEED = 11


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs for each bucket, and the number of tables."""
    signs = max(0, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS)))
    meet = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(MISSED) / math.log(1 - meet))


def units_of_length(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, and the length of the remainder."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def filed_vectors(signs: int, tables: int):
    """Task code: one row for each vector and table."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["embedding"].map(len)):
                vectors = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                unit = units_of_length(vectors)
                directions = np.random.default_rng([SEED, size]).standard_normal((size, tables * signs))
                above = (unit @ directions > 0).reshape(len(part), tables, signs)
                places = above @ (1 << np.arange(signs, dtype=np.int64))
                codes, scale, error = quantised(unit)
                held = pd.DataFrame({
                    "node": part["node"].to_numpy(), "copies": part["copies"].to_numpy(),
                    "vector": [v.tobytes() for v in vectors], "codes": [c.tobytes() for c in codes],
                    "scale": scale, "error": error,
                    "places": [p.tobytes() for p in places.astype(np.int64)]})
                for table in range(tables):
                    yield held.assign(table=table, bucket=(size << 44) | (table << 32) | places[:, table])
    return run


def possible_and_sure(codes: np.ndarray, scale: np.ndarray, error: np.ndarray,
                      threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Which products may reach the threshold, and which certainly do."""
    product = np.zeros((len(codes), len(codes)), dtype=np.float64 if codes.shape[1] > EXACT_SUMS else np.float32)
    for start in range(0, codes.shape[1], EXACT_SUMS):
        part = codes[:, start:start + EXACT_SUMS].astype(np.float32)
        product += part @ part.T
    product *= scale.astype(product.dtype)[:, None]
    product *= scale.astype(product.dtype)
    # |xy - x'y'| <= |x - x'| |y'| + |x| |y - y'|, with |x| = 1 and |y'| <= 1 + |y - y'|
    bound = (error[:, None] * (1 + error) + error + ROUNDING).astype(product.dtype)
    return product + bound >= threshold, product - bound >= threshold


def tile_links(threshold: float):
    """Task code: for each vector its links in a unit, and the least vector
    that they lead to. A pair counts in the first table where it meets."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_units(frames):
            for (_, tile_a, tile_b), unit in frame.groupby(UNIT, sort=False):
                codes = np.stack([np.frombuffer(c, np.int8) for c in unit["codes"]])
                possible, sure = possible_and_sure(
                    codes, unit["scale"].to_numpy(), unit["error"].to_numpy(), threshold)
                tile = unit["tile"].to_numpy()
                if tile_a != tile_b:  # pairs of one tile have a unit of their own
                    possible &= tile[:, None] != tile
                a, b = np.nonzero(np.triu(possible, 1))
                linked = sure[a, b]
                vectors = units_of_length(np.stack([np.frombuffer(v) for v in unit["vector"]]))
                open_pairs = np.flatnonzero(~linked)
                for start in range(0, len(open_pairs), PAIRS_AT_ONCE):
                    at = open_pairs[start:start + PAIRS_AT_ONCE]
                    linked[at] = np.einsum("ij,ij->i", vectors[a[at]], vectors[b[at]]) >= threshold
                a, b = a[linked], b[linked]
                places = np.stack([np.frombuffer(p, np.int64) for p in unit["places"]])
                earlier = np.zeros(len(a), dtype=bool)
                for table in range(int(unit["table"].iloc[0])):
                    earlier |= places[a, table] == places[b, table]
                a, b = a[~earlier], b[~earlier]
                copies, nodes = unit["copies"].to_numpy(), unit["node"].to_numpy()
                links = (np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit))).astype(np.int64)
                some = np.flatnonzero(links)
                yield pd.DataFrame({"node": nodes[some], "links": links[some],
                                    "parent": nodes[lowest_linked(len(unit), a, b)][some]})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine in double precision reaches ``threshold``.

    Needs vec_id (unique, long) and embedding (an array of numbers); other
    columns are ignored. Returns for each vector n_links (others that it links
    with), component_id (the smallest vec_id that links lead to) and kept (true
    for that vector). Null vectors, zero vectors and vectors with null or
    non-finite components link with nothing, nor do vectors of different
    length. Equal vectors are compared once.
    """
    vectors = vectors.select("vec_id", "embedding")
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    classes = cut_lineage(vectors.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    signs, tables = table_plan(classes.count(), threshold)
    filed = classes.mapInPandas(
        filed_vectors(signs, tables), "node long, copies long, vector binary, codes binary, scale double, "
        "error double, places binary, table int, bucket long")
    sizes = cut_lineage(filed.groupBy("bucket").agg(F.count("*").alias("members")))
    units = tile_pairs(filed.join(sizes, "bucket"), "node", F.col("members") / TILE_ROWS)
    links = cut_lineage(units.drop("members").mapInPandas(
        tile_links(threshold), "node long, links long, parent long"))
    components = connected_components(links.where("parent < node").select("node", "parent"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = cut_lineage(classes.join(counts, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    return (vectors.join(labels, "embedding", "left")
            .withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    (F.col("vec_id") == F.col("component_id")).alias("kept")))
