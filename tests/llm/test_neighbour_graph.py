"""Neighbours from the graph against a search over all pairs."""

import numpy as np

from changeflow.llm.neighbour_graph import NeighbourGraph, nearest

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def rows_of(vectors, first=0):
    return [(first + i, [float(x) for x in v], "", "") for i, v in enumerate(vectors)]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + 0.3 * rng.normal(size=(3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    vectors = vectors.astype(np.float32)
    base = spark.createDataFrame(rows_of(vectors), SCHEMA)
    got = {}
    for r in nearest(base, base.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = vectors.astype(float) @ vectors[::50].astype(float).T
    hits = 0
    for q in range(0, 3000, 50):
        scores = exact[:, q // 50].copy()
        assert [r for r, _, _ in got[q]] == list(range(1, 11)) and q not in [v for _, v, _ in got[q]]
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in got[q])
        scores[q] = -np.inf
        hits += len({v for _, v, _ in got[q]} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / 600 > 0.97


def test_equal_vectors_and_repeated_ids(spark):
    rows = rows_of([[1, 0]] * 3000) + rows_of([[2, 0]], 3000) * 100 + rows_of([[0.5, 0.1]] * 5, 3001)
    base = spark.createDataFrame(rows, SCHEMA)
    got = nearest(base, base.where("vec_id in (3, 3001)"), 10).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got if r.query_id == 3] == [3000, 0, 1, 2, 4, 5, 6, 7, 8, 9]
    assert [r.vec_id for r in got if r.query_id == 3001] == [3000, *range(9)]


def test_edges_are_bounded_and_name_other_vectors():
    graph = NeighbourGraph(np.random.default_rng(2).normal(size=(500, 8)), degree=10, beam=20)
    assert graph.edges.shape == (500, 10)
    kept = graph.edges[graph.edges >= 0]
    assert len(kept) > 1000 and kept.max() < 500


def test_odd_rows(spark):
    rows = rows_of([[1, 0], [1, 0], [0.5, 0], [-1, 0], [0, 0], [float("nan"), 1], [float("inf"), 1]])
    rows += [(7, None, "", ""), (8, [None, 1.0], "", ""), (9, [1.0], "", ""), (None, [1.0, 0.0], "", ""), rows[1]]
    base = spark.createDataFrame(rows, SCHEMA)
    got = nearest(base, base, 20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got if r.query_id == 0] == [(0, 1, 1.0), (0, 2, 0.5), (0, 3, -1.0)]
    assert [r.vec_id for r in got if r.query_id == 2] == [0, 1, 3]
    assert {r.query_id for r in got} == {0, 1, 2, 3}
    assert nearest(base.limit(0), base).count() == nearest(base, base.limit(0)).count() == 0
