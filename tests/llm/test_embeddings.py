import numpy as np
import pytest

from eventide.llm import embeddings


def brute_force(rows, threshold=0.95):
    usable = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows
              if v and None not in v and np.isfinite(np.array(v, dtype=float)).all() and any(v)}
    links, low = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    pairs = []
    for a in usable:
        for b in usable:
            if a < b and len(usable[a]) == len(usable[b]):
                x, y = (v / np.abs(v).max() for v in (usable[a], usable[b]))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                    pairs.append((a, b))
                    links[a] += 1
                    links[b] += 1
    for _ in low:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (links[i], low[i], low[i] == i) for i, _ in rows}


def rows(seed, groups, size=24):
    draw = np.random.default_rng(seed)
    made = []
    for _ in range(groups):
        centre = draw.normal(size=size)
        for _ in range(draw.integers(1, 9)):
            made.append((centre + draw.normal(size=size) * draw.uniform(0, 0.35)).tolist())
        made += [made[-1]] * int(draw.integers(0, 3))
    made += [None, [], [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [1.0, 2.0], [2.0, 4.0],
             [1e-38, 2e-38], [3e38, 3e38], [float("inf"), 1.0]]
    return [(3 * i, v) for i, v in enumerate(made)]


@pytest.mark.parametrize("bucket, tile", [(2000, 1000), (40, 15)])
def test_same_links_as_brute_force(spark, monkeypatch, bucket, tile):
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile)
    made = rows(4, 50)
    df = spark.createDataFrame(made, "vec_id long, embedding array<float>").selectExpr("*", "1 as n_links", "2 as node")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(df).collect()}
    assert got == brute_force(made)


def test_error_bound_holds():
    draw = np.random.default_rng(7)
    for size in (3, 64, 1500):
        unit = embeddings.units_of_length(draw.normal(size=(60, size)) ** 3)
        unit[30:] = embeddings.units_of_length(unit[:30] + draw.normal(size=(30, size)) * 0.2 / size ** 0.5)
        possible, sure = embeddings.possible_and_sure(*embeddings.quantised(unit), 0.95)
        true = unit @ unit.T >= 0.95
        assert not (true & ~possible).any() and not (sure & ~true).any()


def test_no_rows(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
