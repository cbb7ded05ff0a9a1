"""Near-duplicate texts: MinHash signatures in a multi-index Hamming join.

A text's signature holds POSITIONS minimum hashes, cut to 16 bits each. Two
texts with similarity s differ in a position with probability 1 - s. The
signature is split into chunks of four positions. If two signatures differ in
at most REACH positions, then by the pigeonhole principle some chunk differs
in one position at most, so the texts agree in that chunk with one position
left out. Every text is therefore filed under each chunk and each left-out
position, and all pairs within REACH meet; at similarity 0.8 a pair lies
beyond it with a probability below 0.0002.

Pairs within reach are joined to clusters, and inside each cluster every pair
is confirmed on the full shingle sets. Texts with equal sets count once, large
groups are compared in tiles, and only one link for each text leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, lowest_linked
from eventide.llm.text import mixed, shingle_sets, text_slices
from eventide.llm.tiles import UNIT, tile_pairs, whole_units
from eventide.session import cut_lineage

POSITIONS = 32
CHUNK = 4
REACH = 2 * (POSITIONS // CHUNK) - 1
TILE_ROWS = 500
TILE_SHINGLES = 500_000
BLOCK = 4096


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of POSITIONS 16-bit values for each non-empty set."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    values = np.concatenate(sets)
    out = np.empty((len(sets), POSITIONS), dtype=np.uint16)
    for k in range(POSITIONS):
        salt, factor = mixed(np.array([2 * k + 1, 2 * k + 2], dtype=np.uint64))
        least = np.minimum.reduceat((values ^ salt) * (factor | np.uint64(1)), starts)
        out[:, k] = mixed(least) >> np.uint64(48)
    return out


def text_facts(width: int):
    """Task code: each text's set size, a 128-bit name of its set, and its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            filled = [s for s in sets if len(s)]
            found = iter(signatures(filled)) if filled else iter(())
            rows = [(int(s.sum().view(np.int64)), int(mixed(s ^ np.uint64(1)).sum().view(np.int64)),
                     next(found).tobytes()) if len(s) else (0, 0, None) for s in sets]
            name_a, name_b, signature = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(name_a, pa.int64()), pa.array(name_b, pa.int64()),
                 pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "name_a", "name_b", "signature"])
    return run


def file_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: the keys under which each signature is filed. A key joins
    the number of the left-out position with the chunk's other positions."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        signed = signed.reshape(-1, POSITIONS).astype(np.int64)
        keys = np.empty_like(signed)
        for left_out in range(POSITIONS):
            first = left_out - left_out % CHUNK
            a, b, c = (signed[:, p] for p in range(first, first + CHUNK) if p != left_out)
            keys[:, left_out] = left_out << 48 | a << 32 | b << 16 | c
        nodes = batch.column("node").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel()), pa.array(np.repeat(nodes, POSITIONS))], ["bucket", "node"])


def close_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task code: join the signatures of each unit that lie within reach, and
    give the least such partner of each, direct or over others."""
    for frame in whole_units(frames):
        signed = np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, POSITIONS)
        unit = frame.groupby(UNIT, sort=False).ngroup().to_numpy()
        left, right = [], []
        at, step = np.arange(len(frame)), 1
        while len(at):
            at = at[at + step < len(frame)]
            at = at[unit[at] == unit[at + step]]
            near = at[(signed[at] != signed[at + step]).sum(axis=1) <= REACH]
            left.append(near)
            right.append(near + step)
            step += 1
        yield forest(frame["node"].to_numpy(), np.concatenate(left), np.concatenate(right))


def forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links (node, parent) that connect what the given links connect."""
    low = lowest_linked(len(nodes), a, b)
    up = np.flatnonzero(nodes != nodes[low])
    return pd.DataFrame({"node": np.maximum(nodes[up], nodes[low[up]]),
                         "parent": np.minimum(nodes[up], nodes[low[up]])})


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    code = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    shared = np.bincount(code)[code] > 1  # the others lie in no intersection
    _, code = np.unique(code[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    edges = np.searchsorted(code, np.arange(0, (code[-1] if len(code) else -1) + 1 + BLOCK, BLOCK))
    for start, end in zip(edges[:-1], edges[1:]):
        held = np.zeros((len(sets), BLOCK), dtype=np.float32)
        held[owner[start:end], code[start:end] % BLOCK] = 1
        common += held @ held.T
    return common


def confirmed_links(percent: int):
    """Task code: link the sets of each unit whose similarity is high enough."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_units(frames):
            for _, unit in frame.groupby(UNIT, sort=False):
                sets = [np.frombuffer(s, np.uint64) for s in unit["shingles"]]
                size = np.array([len(s) for s in sets])
                common = common_counts(sets).astype(np.int64)
                alike = 100 * common >= percent * (size[:, None] + size[None, :] - common)
                yield forest(unit["node"].to_numpy(), *np.nonzero(np.triu(alike, 1)))
    return run


def full_sets(width: int):
    """Task code: the shingle set of each text beside its other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("bucket"), batch.column("tiles"), sets],
                ["node", "bucket", "tiles", "shingles"])
    return run


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word runs are alike.

    Two documents are linked if the intersection of their sets is at least
    ``percent`` per cent of the union; A-Z count as a-z. Needs doc_id (unique,
    long) and text, ignores other columns, and returns for each document
    n_shingles (the set's size), component_id (the smallest doc_id that links
    lead to) and kept (true for that document). Null texts and texts without
    words link with nothing; a text shorter than a run is one run.
    """
    texts = documents.select("doc_id", "text")
    facts = cut_lineage(texts.mapInArrow(
        text_facts(width),
        "doc_id long, n_shingles long, name_a long, name_b long, signature binary"))
    name = ["n_shingles", "name_a", "name_b"]
    classes = cut_lineage(facts.where("n_shingles > 0").groupBy(*name)
                          .agg(F.min("doc_id").alias("node"),
                               F.first("signature").alias("signature")))

    filed = classes.select("node", "signature").mapInArrow(file_keys, "bucket long, node long")
    shared = filed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = (filed.join(cut_lineage(shared), "bucket")
               .join(classes.select("node", "signature"), "node"))
    close = (tile_pairs(members, "node", F.col("members") / TILE_ROWS)
             .select(*UNIT, "node", "signature").mapInPandas(close_links, "node long, parent long"))
    clusters = connected_components(close)

    grouped = (clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
               .withColumnRenamed("component", "bucket")
               .join(classes.select("node", "n_shingles"), "node"))
    tiles = grouped.groupBy("bucket").agg(F.greatest(
        F.count("*") / TILE_ROWS, F.sum("n_shingles") / TILE_SHINGLES).alias("tiles"))
    sets = (texts.withColumnRenamed("doc_id", "node")
            .join(cut_lineage(grouped.join(tiles, "bucket").select("node", "bucket", "tiles")), "node")
            .mapInArrow(full_sets(width), "node long, bucket long, tiles double, shingles binary"))
    links = (tile_pairs(sets, "node", F.col("tiles")).select(*UNIT, "node", "shingles")
             .mapInPandas(confirmed_links(percent), "node long, parent long"))
    found = connected_components(links)

    labels = cut_lineage(classes.join(found, "node", "left").select(
        *name, F.coalesce("component", "node").alias("component_id")))
    return (facts.drop("signature").join(labels, name, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))
