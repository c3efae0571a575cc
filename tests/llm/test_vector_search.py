"""Vector search against brute force."""

from __future__ import annotations

import math

import numpy as np

from llm import cover_tree, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, ids, k=10):
    ok = {r[0]: [math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows
          if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    out = []
    for q in ids:
        if q in ok:
            best = sorted((-sum(a * b for a, b in zip(ok[q], v)), i) for i, v in ok.items() if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def table(rng, n):
    """Made-up vectors: a dense cluster, copies of one vector, ties, a far point and unusable rows."""
    rows = [rng.normal(size=6) for _ in range(n)] + [np.ones(6) + rng.normal(size=6) / 50 for _ in range(n)]
    rows += [np.full(6, 0.5)] * n + [np.zeros(6), np.full(6, 1e4)]
    rows = [[float(np.float32(x)) for x in r] for r in rows]
    rows += [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    order = rng.permutation(len(rows))
    return [(int(i), r, 1, "clash") for i, r in zip(order, rows)]


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 64)
    monkeypatch.setattr(vector_search, "SAMPLE", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 30)
    rows = table(np.random.default_rng(5), 150)
    data = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = vector_search.top_products(data, data.where("vec_id % 7 = 0")).collect()
    assert sorted(map(tuple, got)) == brute(rows, [r[0] for r in rows if r[0] % 7 == 0])


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 2.0], 1, None), (100, [0.5, -0.25], 1, None), (3, None, 1, None)]
    data = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, vector_search.top_products(data, data).collect())) == brute(rows, [0, 100])
    none = data.where("vec_id < 0")
    assert vector_search.top_products(none, none).count() == 0
    assert vector_search.top_products(none, data).count() == 0


def test_every_node_covers_its_points():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(900, 3)), rng.normal(size=(20, 3)) * 1e6, np.ones((400, 3))])
    tree = cover_tree.CoverTree(points, leaf=16)
    assert sorted(tree.order) == list(range(len(points)))
    for i in range(len(tree.begin)):
        own = points[tree.order[tree.begin[i]:tree.end[i]]]
        assert (np.linalg.norm(own - tree.centre[i], axis=1) <= tree.radius[i] + 1e-6).all()
        assert not tree.is_leaf[i] or len(own) <= 16 or tree.radius[i] == 0


def test_tree_search_drops_nothing():
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(12, 5)) * 100
    points = np.floor(middles[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 5)) * 4)
    queries, ids = points[:700], rng.permutation(3000)
    got = cover_tree.best_products(queries, np.full(700, -np.inf), points, ids, 5)
    for q in range(0, 700, 50):
        best = sorted(zip(-(points @ queries[q]), ids))[:5]
        mine = got[0] == q
        assert sorted(zip(-got[2][mine], got[1][mine])) == best
