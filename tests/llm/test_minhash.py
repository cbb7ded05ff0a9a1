import random

import numpy as np
import pyarrow as pa

from eventide.llm import minhash
from eventide.llm.components import connected_components
from eventide.llm.text import shingle_sets


def brute_force(rows, width, percent):
    """Set sizes and smallest linked ids, from plain Python sets of word tuples."""
    sets = {}
    for doc_id, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            lowered = lowered.replace(space, " ")
        words = [w for w in lowered.split(" ") if w]
        runs = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
        sets[doc_id] = set(runs or ([tuple(words)] if words else []))
    parent = {d: d for d in sets}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((top(a), top(b)))
                    parent[high] = low
    return {d: (len(sets[d]), top(d), top(d) == d) for d in sets}


def made_up_texts(seed, groups, copies):
    """Random word texts made for the test, each with copies of rising distance."""
    draw = random.Random(seed)
    rows = []
    for _ in range(groups):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([3, 30, 120, 400]))]
        for copy in range(draw.randrange(1, copies)):
            changed = [w if draw.random() > 0.012 * copy else "other" for w in words]
            rows.append(" ".join(changed))
    draw.shuffle(rows)
    return [(i * 7, t) for i, t in enumerate(rows)]


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_same_groups_as_brute_force(spark, monkeypatch):
    rows = made_up_texts(1, 60, 8)
    rows += [(100001, None), (100002, ""), (100003, " \t\n"), (100004, "One two"), (100005, "one  TWO"),
             (100006, "one"), (100007, "É é"), (100008, "é é"), (100009, "a " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'x' as signature", "1 as bucket", "2 as node")
    assert result(minhash.near_duplicates(docs, 4)) == brute_force(rows, 4, 80)


def test_large_group_in_many_tiles(spark, monkeypatch):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(160):
        words = list(base)
        for _ in range(draw.randrange(1, 7)):
            words[draw.randrange(150)] = f"n{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(minhash, "TILE_ROWS", 20)
    assert result(minhash.near_duplicates(docs)) == brute_force(rows, 5, 80)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert minhash.near_duplicates(docs).count() == 0


def test_signatures_within_reach_share_a_key():
    draw = np.random.default_rng(5)
    for _ in range(200):
        a = draw.integers(0, 1 << 16, minhash.POSITIONS).astype(np.uint16)
        b = a.copy()
        changed = draw.choice(minhash.POSITIONS, minhash.REACH, replace=False)
        b[changed] += 1
        batch = pa.RecordBatch.from_pydict({"node": [1, 2], "signature": [a.tobytes(), b.tobytes()]})
        filed = next(minhash.file_keys([batch])).to_pandas()
        keys = [set(filed.bucket[filed.node == n]) for n in (1, 2)]
        assert keys[0] & keys[1]


def test_shingle_sets_of_slices():
    texts = pa.array(["skip me", "A b c d e", None, "a B  c\nd"])
    full, none, part = shingle_sets(texts.slice(1), 4)
    assert len(full) == 2 and len(none) == 0 and part[0] in full


def test_components_of_long_chains_and_stars(spark):
    draw = random.Random(9)
    names = draw.sample(range(10**6), 400)
    pairs = list(zip(names[:200], names[1:200])) + [(names[200], n) for n in names[201:]]
    rows = [(max(p), min(p)) for p in pairs]
    found = connected_components(spark.createDataFrame(rows, "node long, parent long"))
    got = {r.node: r.component for r in found.collect()}
    want = {n: min(part) for part in (names[:200], names[200:]) for n in part if n != min(part)}
    assert got == want
