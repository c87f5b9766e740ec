"""Operators on vectors against brute force."""

import numpy as np
import pytest

from bookwise.llm.embedding_dedup import CapFilters, link_near_vectors
from bookwise.llm.nearest import nearest_vectors

ODD = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [1.0] * 3)]


def table(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    rows = np.concatenate([centres + random.normal(size=(40, 16)) * s for s in (0, 0.05, 0.2, 0.4)] + [centres[:5]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + ODD
    return spark.createDataFrame(data, "vec_id long, embedding array<double>"), unit @ unit.T


def test_links_and_groups(spark):
    vectors, cosine = table(spark)
    near = cosine >= 0.9
    group = np.arange(len(near))
    for _ in near:
        group = np.array([group[row].min() for row in near])
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(vectors).collect()}
    assert all(got[i] == (0, i) for i, _ in ODD)
    found = sum(got[i][0] for i in range(len(near)))
    assert 0.98 * (near.sum() - len(near)) <= found <= near.sum() - len(near)
    assert np.mean([got[i][1] == group[i] for i in range(len(near))]) > 0.95
    assert link_near_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("count, dim", [(5, 64), (300, 2), (2_000, 8), (10_000, 64), (3_000_000, 64)])
def test_pairs_at_the_threshold_share_a_filter_at_every_size(count, dim):
    random = np.random.default_rng(2)
    one, other = random.normal(size=(2, 500, dim))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    caps = CapFilters(count, dim, 0.9)
    passed = [set(zip(*(x.tolist() for x in caps.passed(v)))) for v in (one, 0.9 * one + 0.19 ** 0.5 * other)]
    assert len({row for row, _ in passed[0] & passed[1]}) >= 0.99 * len(one)


def test_nearest_are_exact(spark):
    vectors, cosine = table(spark)
    got = {(r.query_id, r.rank): r.vec_id for r in nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=3).collect()}
    for q in range(0, len(cosine), 10):
        scores = np.round(cosine[q], 12)
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:3]
        assert sorted(got[q, k] for k in (1, 2, 3)) == sorted(order)
    assert nearest_vectors(vectors, vectors.limit(0)).count() == 0


def test_nearest_in_order_with_ties_and_repeats(spark):
    data = [(9, [1.0, 0.0], "a"), (3, [2.0, 0.0], "b"), (5, [4.0, 0.0], "c"), (5, [4.0, 0.0], "c"), (4, [0.0, 3.0], "d"),
            (7, [3.0, 4.0], "e"), (None, [1.0, 0.0], "f")]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, score string")
    got = nearest_vectors(vectors, vectors.where("vec_id in (9, 5)"), k=4).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [
        (5, 1, 3, 1.0), (5, 2, 9, 1.0), (5, 3, 7, 0.6), (5, 4, 4, 0.0),
        (9, 1, 3, 1.0), (9, 2, 5, 1.0), (9, 3, 5, 1.0), (9, 4, 7, 0.6)]
