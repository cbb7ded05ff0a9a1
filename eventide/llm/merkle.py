"""A Merkle manifest: one digest for a whole dataset, and proofs for its rows.

Rows are the leaves of a tree for each source; the roots of these trees are the
leaves of one more tree. A parent is the SHA-256 of its children's digests, up to
16, one after the other. While a parent is hashed, the state of the hash before
each child is kept. Whoever holds another digest for a child resumes that state
with the new digest and the siblings to its right, so the siblings to the left
are never hashed again.

Trees are cut into blocks of 4,096 leaves with three levels each. A task hashes
whole blocks, and the roots of the blocks are the leaves of the next round. On
the way back each block is told the siblings on its path to the root, a few
kilobytes for all its leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT ** LEVELS
BATCH_ROWS = 4096

NODE = "tree string, place long, total long, digest string"
PATH = "array<struct<left: string, right: string>>"
# The way from a node to the root: for each level the parent's hash state before
# the node, and the siblings on both sides.
Path = list[tuple]


def leaf_digest(columns: Iterable[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the
    value, or as a hyphen if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def parents(level: list[str]) -> tuple[list[str], list]:
    """The next level, and for each node its parent's hash state before it."""
    above, states = [], []
    for start in range(0, len(level), FANOUT):
        state = sha256()
        for digest in level[start:start + FANOUT]:
            states.append(state.copy())
            state.update(digest.encode())
        above.append(state.hexdigest())
    return above, states


def block_levels(digests: list[str], total: int) -> tuple[str, list[tuple[list[str], list]]]:
    """The root of a block and its levels, the leaves first. A tree of ``total``
    leaves that fits into one block ends where a single node is left."""
    levels = []
    while total > 1 and len(levels) < LEVELS:
        above, states = parents(digests)
        levels.append((digests, states))
        digests, total = above, -(-total // FANOUT)
    return digests[0], levels


def leaf_paths(levels: list[tuple[list[str], list]], to_root: Path) -> Iterator[Path]:
    """The path of each leaf of a block, given that of the block's root."""
    paths: Iterable[Path] = [to_root]
    for level, states in reversed(levels):
        def below(paths=paths, level=level, states=states) -> Iterator[Path]:
            for parent, path in enumerate(paths):
                start = parent * FANOUT
                run = level[start:start + FANOUT]
                for i, state in enumerate(states[start:start + FANOUT]):
                    yield [(state, "".join(run[:i]), "".join(run[i + 1:])), *path]
        paths = below()
    return iter(paths)


def fold(digest: str, path: Path) -> str:
    """The root that follows from a leaf's digest and the siblings on its path."""
    for before, _, right in path:
        state = before.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def resumed(path: list[dict]) -> Path:
    """A path as received from another task, with the hash states."""
    return [(sha256(step["left"].encode()), step["left"], step["right"]) for step in path]


def in_blocks(nodes: DataFrame, task: Callable[[list[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``task`` to the rows of each block, in order of their places."""
    fields = nodes.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = (out for _, block in groupby(rows, itemgetter("tree", "block")) for out in task(list(block)))
        while held := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*held), fields)], schema=fields)

    return (nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
            .mapInArrow(run, schema))


def with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.call_function("div", F.col("place"), F.lit(BLOCK)))


def block_roots(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks, as the leaves of smaller trees."""
    def task(block: list[dict]) -> Iterator[tuple]:
        first = block[0]
        root, _ = block_levels([node["digest"] for node in block], first["total"])
        yield first["tree"], first["block"], -(-first["total"] // BLOCK), root

    return cut_lineage(in_blocks(with_block(nodes.select("tree", "place", "total", "digest")), task, NODE))


def to_roots(nodes: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their blocks, and so on to one node for each tree."""
    rounds = [nodes]
    while rounds[-1].agg(F.max("total")).first()[0] > 1:
        rounds.append(block_roots(rounds[-1]))
    return rounds


def with_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The nodes by block, each block led by a row with the path of its root."""
    heads = paths.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "path")
    return with_block(nodes).unionByName(heads, allowMissingColumns=True)


def node_paths(rounds: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The paths of the first round's blocks, given those of the trees' roots."""
    def task(block: list[dict]) -> Iterator[tuple]:
        head, *nodes = block
        _, levels = block_levels([node["digest"] for node in nodes], nodes[0]["total"])
        for node, path in zip(nodes, leaf_paths(levels, resumed(head["path"]))):
            yield node["tree"], node["place"], [{"left": left, "right": right} for _, left, right in path]

    for nodes in reversed(rounds):
        paths = in_blocks(with_paths(nodes, paths), task, f"tree string, place long, path {PATH}")
    return cut_lineage(paths)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add a row's ``place`` in its ``tree``, from 0, and the tree's ``total``.

    Rows are sorted over all tasks, so a tree may be of any size; only counts for
    each task and tree are summed up tree by tree."""
    rows = cut_lineage(rows)  # the sort reads them twice
    rows = cut_lineage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id())
                       .withColumn("task", F.shiftright("row", 33)))
    tasks = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("tree", "task", F.sum("rows").over(tree).alias("total"),
                         (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(tasks, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "task", "shift"))


def prove_rows(rows: DataFrame, source: str, key: str, leaf: str, claimed: str) -> DataFrame:
    """Build the manifest of all rows and hold claimed digests against it.

    ``leaf`` is a row's digest, ``claimed`` the one that somebody else found for
    it, or null to use the row's own. Leaves are ordered by ``key`` within their
    ``source``, sources bytewise; nulls come first, and a null source is a source
    of its own. Rows with the same key are ordered by their digests, so repeated
    rows have a leaf each. Other columns are ignored.

    Returns for each row its key and leaf, the ``subroot`` of its source, the
    ``root`` of all, ``proof_sha256``, the digest of the siblings on its path
    from the bottom up, ``folded_root``, the root that follows from the claimed
    digest, and ``verified``, whether it is the true one. An empty table gives
    an empty result.
    """
    leaves = cut_lineage(numbered(rows.select(
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"), F.col(key).alias("key"),
        F.col(leaf).alias("digest"), F.col(claimed).alias("claimed")), ["key", "digest"]))
    if leaves.isEmpty():
        return leaves.select(F.col("key").alias(key), F.col("digest").alias("leaf"), *(
            F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")), F.lit(True).alias("verified"))
    rounds = to_roots(leaves)
    subroots = rounds[-1].select("tree", "digest")
    sources = cut_lineage(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"),
                                   ["source"]))
    upper = to_roots(sources)
    root = upper[-1].first()["digest"]
    top = upper[-1].select("tree", "place", F.expr(f"CAST(array() AS {PATH})").alias("path"))
    source_paths = (node_paths(upper[:-1], top).join(sources.select("place", "source"), "place")
                    .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path"))

    def task(block: list[dict]) -> Iterator[tuple]:
        head, *nodes = block
        _, levels = block_levels([node["digest"] for node in nodes], nodes[0]["total"])
        for node, path in zip(nodes, leaf_paths(levels, resumed(head["path"]))):
            siblings = "".join(left + right for _, left, right in path)
            yield (node["key"], node["digest"], node["tree"], sha256(siblings.encode()).hexdigest(),
                   fold(node["claimed"] or node["digest"], path))

    kind = leaves.schema["key"].dataType.simpleString()
    proofs = in_blocks(with_paths(leaves, node_paths(rounds[1:-1], source_paths)), task,
                       f"key {kind}, leaf string, tree string, proof_sha256 string, folded_root string")
    return proofs.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
