import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import vector_search
from saldo.llm.vector_search import nearest


def brute_force(rows, k):
    """Exact neighbours of the rows whose id is divisible by 3."""
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    found = []
    for at, (query, vector) in enumerate(rows):
        if query % 3 == 0:
            others = sorted((-round(float(vector @ v), 9), i) for j, (i, v) in enumerate(rows) if j != at)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(found)


def answers(spark, rows, **options):
    rows = [(i, v and [None if x is None else float(x) for x in v], "x") for i, v in rows]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    got = nearest(vectors, F.col("vec_id") % 3 == 0, **options).collect()
    return sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got)


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(200)]  # many equal scores and copies
    rows += [(300 + i, [1, 2, 3, 2, 1]) for i in range(60)] + [(6, [1, 0, 0, 0, 1]), (6, [1, 0, 0, 0, 1])]
    rows += [(900, None), (903, [0, 0, 0, 0, 0]), (906, [1, None, 1, 1, 1]), (909, [float("nan")] * 5), (912, [float("inf")] * 5), (None, [1] * 5)]
    assert answers(spark, rows, k=7) == brute_force(rows, 7)


def test_fewer_rows_than_asked_for(spark):
    rows = [(3, [1.0, 0.0]), (4, [0.0, -1.0]), (5, [2.0, 0.5])]
    assert answers(spark, rows) == [(3, 1, 5, 2.0), (3, 2, 4, 0.0)]
    assert answers(spark, rows[:1]) == []
    assert answers(spark, []) == []


def test_other_lengths_take_no_part(spark):
    assert answers(spark, [(3, [1.0, 0.0]), (4, [1.0, 1.0]), (6, [1.0])]) == [(3, 1, 4, 1.0)]


@pytest.mark.parametrize("clusters, scale", [(0, 0.0), (40, 0.0), (40, 1.0)])
def test_recall(spark, monkeypatch, clusters, scale):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 90)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    if clusters:
        vectors = rng.normal(size=(clusters, 24))[rng.integers(0, clusters, 3000)] + 0.3 * vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = (vectors * np.exp(scale * rng.normal(size=(3000, 1)) / 2)).astype(np.float32)
    vectors[:1000] = vectors[0]  # a third of all rows are copies of one vector
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = {}
    for query, rank, other, score in answers(spark, rows, k=10, sample_rows=1500):
        assert score == pytest.approx(exact[query, other], abs=1e-6)
        got.setdefault(query, []).append(other)
    assert sorted(got) == list(range(0, 3000, 3)) and all(len(set(o)) == 10 for o in got.values())
    best = np.argsort(-np.round(exact, 12), axis=1, kind="stable")[:, :10]
    assert np.mean([np.isin(best[q], o).mean() for q, o in got.items() if q >= 1000]) >= 0.9
    assert all(o == [i for i in range(11) if i != q][:10] for q, o in got.items() if q < 1000 and not scale)
