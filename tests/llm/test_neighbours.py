"""Nearest neighbours against an exhaustive search."""

import numpy as np
from pyspark.sql import functions as F

from flotaspark.llm import neighbours as N


def exhaustive(rows, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    size = np.sqrt((x * x).sum(axis=1))
    out = {}
    for q in range(0, len(ids)):
        if ids[q] % 10 == 0:
            scores = (x * x[q]).sum(axis=1) / (size * size[q])
            scores[q] = -2
            out[int(ids[q])] = [int(i) for i in ids[np.lexsort((ids, -scores))[:k]]]
    return out


def nearest(df, k=5):
    got = N.nearest_neighbours(df, "vec_id", "embedding", F.col("vec_id") % 10 == 0, k).collect()
    out = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(N, "CELL_ROWS", 200)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 32))
    rows = [(i, (centres[i % 12] + 0.7 * rng.standard_normal(32)).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3900)]  # one very common vector
    want = exhaustive(rows, 5)
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert set(got) == set(want)
    hits = sum(len(set(want[q]) & set(got[q])) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    assert all(got[q] == want[q] for q in range(3000, 3900, 10))


def test_equal_vectors_in_different_leaves(monkeypatch):
    rng = np.random.default_rng(6)
    # As if each projection were rounded differently, which deals equal vectors to many leaves.
    build, place = N.build_cells, N.cell_of
    rounded = lambda points: points * (1 + rng.integers(-4, 5, points.shape) * 2.0**-52)
    monkeypatch.setattr(N, "build_cells", lambda points, rows: build(rounded(points), rows))
    monkeypatch.setattr(N, "cell_of", lambda tree, points: place(tree, rounded(points)))
    common = rng.standard_normal(32)
    vectors = np.vstack([rng.standard_normal((300, 32)), np.tile(common, (900, 1))])
    axes = N.directions(32, 10)
    index = N.Index(np.arange(1200), vectors, axes)
    for own in range(300, 1200, 60):
        found, _ = index.search(own, common, axes, 5, -1.0, N.CONFIDENCE)
        assert found.tolist() == [i for i in range(300, 306) if i != own][:5]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]),
            (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [2.0, 0.0]), (8, [1.0]), (9, []),
            (10, [0.0, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows],
                               "vec_id long, embedding array<float>, vector string")
    assert nearest(df) == {0: [7, 1]}
    assert nearest(df.limit(0)) == {}
