"""The manifest equals one built node by node in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from eventide.llm import merkle


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each leaf its path: runs of siblings with a gap."""
    owners = [[i] for i in range(len(leaves))]
    paths, nodes = [[] for _ in leaves], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append([None if j == i else nodes[j] for j in run])
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
              for s in sources]
    trees = [tree([r[2] for r in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    found = []
    for group, (subroot, paths), above in zip(groups, trees, upper):
        for (key, _, leaf, claimed), path in zip(group, paths):
            folded = claimed or leaf
            for run in path + above:
                folded = digest(*(n or folded for n in run))
            proof = digest(*(n for run in path + above for n in run if n))
            found.append((key, leaf, subroot, root, proof, folded, folded == root))
    return found


def check(spark, rows: list[tuple]) -> None:
    table = spark.createDataFrame(rows, "id long, site string, own string, theirs string").withColumn("leaf", F.lit(1))
    found = merkle.prove_rows(table, "site", "id", "own", "theirs")
    assert found.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(rows)))


def test_sources_of_all_sizes(spark):
    draw = random.Random(5)
    sizes = {"one": 1, None: 2, "": 16, "é": 17, "z": 300, "hot": 4096 * 2 + 1, "block": 4096, **{f"s{i}": 1 for i in range(20)}}
    rows = []
    for site, size in sizes.items():
        for i in draw.sample(range(-100, 10 * size), size):
            rows.append((i, site, digest(str(site), str(i)), draw.choice([None, None, digest(str(i)), digest(str(site), str(i))])))
    check(spark, rows)


def test_single_rows_repeats_and_null_keys(spark):
    check(spark, [(1, "a", digest("x"), None)])
    check(spark, [(1, None, digest("x"), digest("y"))])
    check(spark, [(1, "a", digest("x"), None)] * 3 + [(1, "a", digest("y"), None), (None, "a", digest("z"), None)])


def test_empty_table(spark):
    table = spark.createDataFrame([], "id long, site string, own string, theirs string")
    found = merkle.prove_rows(table, "site", "id", "own", "theirs")
    assert found.count() == 0 and found.columns[-1] == "verified"


def test_leaf_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(7, "é", None), (None, "", "-")], "n long, a string, b string")
    found = [r[0] for r in rows.select(merkle.leaf_digest([F.col("n"), F.col("a"), F.col("b")])).collect()]
    assert found == [digest("1:7", "2:é", "-"), digest("-", "0:", "1:-")]
