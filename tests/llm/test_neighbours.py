"""Neighbour search against comparing every query with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, cell string"


def search(spark, vectors, step=20, **options):
    rows = spark.createDataFrame([(n, vector, "made up") for n, vector in vectors], SCHEMA)
    found = {}
    for row in neighbours.nearest(rows, F.col("vec_id") % step == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    return found


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_recall_against_all_vectors(spark, spread):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(6000, 24)) + 2 * draw.normal(size=(30, 24))[draw.integers(0, 30, 6000)]
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None] * np.exp(spread * draw.normal(size=(6000, 1)))).astype(np.float32)
    found = search(spark, enumerate(vectors.tolist()))
    exact, hits = vectors.astype(float), 0
    for query in range(0, 6000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({*np.argsort(-scores)[:20].tolist()} & {near for _, near, _ in found[query]})
        assert [rank for rank, *_ in found[query]] == list(range(1, 21))
        assert np.allclose([score for *_, score in found[query]], scores[[near for _, near, _ in found[query]]])
    assert hits >= 0.9 * 300 * 20


def test_equal_vectors_tie_by_id(spark):
    same = np.random.default_rng(3).normal(size=16).tolist()
    other = np.random.default_rng(4).normal(size=(3000, 16)).tolist()
    found = search(spark, [(n, same if n % 3 else other[n]) for n in range(3000)], step=1000, count=5)
    assert [near for _, near, _ in found[1000]] == [1, 2, 4, 5, 7]


def test_only_candidates_are_added_up_exactly(monkeypatch):
    """One leaf with repeated vectors, and with some queries' ids many times: the best of each query, from few exact sums."""
    draw, count = np.random.default_rng(5), 20
    vectors = np.repeat(draw.normal(size=(100, 16)), 2, axis=0)
    ids = np.where(np.arange(200) < 190, np.arange(200), 3)
    index = neighbours.Index(draw.normal(size=(17, neighbours.DIMENSIONS)), np.linalg.norm(vectors, axis=1).max(), np.zeros(0, np.int64),
                             np.zeros(0), neighbours.chi_square_limit(neighbours.DIMENSIONS, 0.97))
    summed, add_up = [], neighbours.inner_products
    monkeypatch.setattr(neighbours, "inner_products", lambda *pairs: summed.append(len(pairs[1])) or add_up(*pairs))
    of, near, scores = neighbours.Tree(index, ids, vectors).search(ids[:50], vectors[:50], np.full(50, -np.inf), count)
    for query in range(50):
        others = np.flatnonzero(ids != ids[query])
        exact = add_up(vectors, np.full(len(others), query), vectors, others)
        best = np.lexsort((ids[others], -exact))[:count]
        assert near[of == query].tolist() == ids[others][best].tolist() and scores[of == query].tolist() == exact[best].tolist()
    assert sum(summed) <= 50 * (count + 1)

    few = neighbours.Tree(index, ids[180:], vectors[180:]).search(ids[3:4], vectors[3:4], np.full(1, -np.inf), count)
    assert sorted(few[1].tolist()) == list(range(180, 190))


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    found = search(spark, [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
                           (7, []), (8, [3.0]), (None, [1.0, 1.0]), (20, [0.0, 0.0]), (40, [0.0, -1.0])])
    assert found == {0: [(1, 8, 3.0), (2, 1, 2.0), (3, 40, 0.0)], 40: [(1, 0, 0.0), (2, 8, 0.0), (3, 1, -1.0)]}


def test_no_vectors(spark):
    assert search(spark, []) == {} and search(spark, [(3, None)]) == {}


def test_chi_square_limit():
    assert neighbours.chi_square_limit(2, 0.95) == pytest.approx(5.991, abs=1e-3)
    assert neighbours.chi_square_limit(8, 0.95) == pytest.approx(15.507, abs=1e-3)
