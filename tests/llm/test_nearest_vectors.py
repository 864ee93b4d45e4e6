"""The neighbour search against a full comparison."""

import numpy as np
import pytest

from dealclock.llm import nearest_vectors
from dealclock.llm.nearest_vectors import best, nearest, scan

ROWS = "vec_id long, embedding array<float>, size int, list int"


def frame(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, 1, 1) for i, v in zip(ids, vectors, strict=True)], ROWS)


def exact(vectors, query, k):
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    scores = units @ units[query]
    return [i for i in np.lexsort((np.arange(len(units)), -np.round(scores, 12))) if i != query][:k]


@pytest.fixture
def small_blocks(monkeypatch):
    """Many lists, blocks and a sample that misses most vectors, on few rows."""
    for name, value in {"LIST_ROWS": 100, "BLOCK_ROWS": 64, "SAMPLE_ROWS": 300}.items():
        monkeypatch.setattr(nearest_vectors, name, value)


def test_recall_against_all_vectors(spark, small_blocks):
    rng = np.random.default_rng(0)
    middles = rng.standard_normal((30, 48))
    vectors = [*(middles[rng.integers(30, size=1500)] + 0.7 * rng.standard_normal((1500, 48))), *rng.standard_normal((500, 48))]
    vectors = [v.tolist() for v in vectors]
    rows = frame(spark, vectors)
    found = {}
    for r in nearest(rows, rows.filter("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        a, b = (np.array(vectors[i], np.float32).astype(float) for i in (r.query_id, r.vec_id))
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    assert len(found) == 100 and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    hits = sum(len({*f.values()} & {*exact(vectors, q, 5)}) for q, f in found.items())
    assert hits >= 0.95 * 500


def test_copies_ties_and_odd_vectors(spark, small_blocks):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0, 0.0]]
    vectors = [*odd, [0.0, 2.0], *[[1.0, 0.0]] * 200]
    rows = frame(spark, vectors).unionByName(frame(spark, [[1.0, 0.0]], ids=[None]))
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest(rows, rows.filter("vec_id <= 8 or vec_id = 100"), k=3).collect()]
    assert sorted(got) == [(7, 1, 8), (7, 2, 9), (7, 3, 10), (8, 1, 9), (8, 2, 10), (8, 3, 11),
                           (100, 1, 8), (100, 2, 9), (100, 3, 10)]


def test_few_vectors(spark):
    rows = frame(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]])
    got = [(r.query_id, r["rank"], r.vec_id) for r in nearest(rows, rows).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 2), (0, 2, 1), (1, 1, 2), (1, 2, 0), (2, 1, 0), (2, 2, 1)]
    assert nearest(rows.limit(0), rows).count() == nearest(rows, rows.limit(0)).count() == 0


def test_scan_gives_up_far_vectors_early():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((500, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors[:50] + 0.01 * rng.standard_normal((50, 64)).astype(np.float32)
    q, v = scan(near, vectors, np.full(50, 0.1))
    assert q.tolist() == v.tolist() == list(range(50))


def test_best_breaks_ties_by_id():
    top = best(np.array([0.5, 0.9, 0.5, 0.5, 0.1]), np.array([1, 1, 1, 0, 1]), np.array([9, 8, 3, 2, 1]), 2)
    assert top.tolist() == [3, 1, 2]
