"""Recommendations for users without factors, against the same minimum found with plain numpy."""

import numpy as np
import pytest

from recflow.operators.fold_in import fold_in_users, gram_matrix, recommend_new_users
from recflow.plans import data, serving


def plain_ratings(watched, items, reg=0.1):
    """Ratings of all ``items`` for a user who watched ``watched``; weighted least squares over the whole catalog."""
    ids = sorted(items)
    y = np.array([items[i] for i in ids], dtype=np.float64)
    seen = np.array([watched.get(i, 0) for i in ids])
    weight, n = np.sqrt(1 + seen), (seen > 0).sum()
    rows = np.vstack([weight[:, None] * y, np.sqrt(reg * n) * np.eye(y.shape[1])])
    vector = np.linalg.lstsq(rows, np.concatenate([weight * (seen > 0), np.zeros(y.shape[1])]), rcond=None)[0]
    return dict(zip(ids, y @ vector))


def check(rows, matrix, known, items, k):
    users = {}
    for user, movie, count in matrix:
        if user not in known and movie in items:
            users.setdefault(user, {})[movie] = count
    got = {}
    for r in rows:
        got.setdefault(r.user_id, []).append(r)
    assert set(got) == set(users)
    for user, watched in users.items():
        want, mine = plain_ratings(watched, items), sorted(got[user], key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, min(k, len(items)) + 1)) and len({r.movie_id for r in mine}) == len(mine)
        assert np.allclose([r.rating for r in mine], sorted(want.values(), reverse=True)[:k], atol=1e-9)
        assert np.allclose([r.rating for r in mine], [want[r.movie_id] for r in mine], atol=1e-9)


def test_every_new_user_of_the_log(spark, odd):
    matrix = [tuple(r) for r in data.matrix(spark, odd).collect()]
    known = {r.id for r in data.user_factors(spark, odd).collect()}
    items = {r.id: r.features for r in data.item_factors(spark, odd).collect()}
    check(serving.recommend_new_users(spark, odd).collect(), matrix, known, items, 10)


def test_ties_repeats_and_missing_sides(spark):
    random = np.random.default_rng(5)
    items = {i: random.standard_normal(4).astype(np.float32).tolist() for i in range(30)}
    items |= {100 + i: items[i] for i in range(30)}  # every movie has a twin
    matrix = [(1, 3, 2.0), (1, 5, 1.0), (2, 3, 2.0), (2, 5, 1.0), (3, 999, 4.0), (4, 3, 1.0), (5, 7, 300.0)]
    pairs = spark.createDataFrame(matrix, "user_id int, movie_id int, watch_count float")
    factors = spark.createDataFrame(list(items.items()), "id long, features array<float>")
    known = spark.createDataFrame([(4, items[0])], "id long, features array<float>")
    rows = recommend_new_users(pairs.repartition(5), known, factors, 12).collect()
    check(rows, matrix, {4}, items, 12)
    lists = {u: [(r.rank, r.movie_id, r.rating) for r in sorted(rows, key=lambda r: r.rank) if r.user_id == u] for u in (1, 2)}
    assert lists[1] == lists[2]
    assert all(b[1] == a[1] + 100 for a, b in zip(lists[1][::2], lists[1][1::2]))  # twins tie: the smaller id first
    assert recommend_new_users(pairs, known, factors.limit(0)).isEmpty() and recommend_new_users(pairs.limit(0), known, factors).isEmpty()


@pytest.mark.parametrize("parts", [1, 7])
def test_one_matrix_stands_for_the_catalog(spark, parts):
    y = np.arange(60, dtype=np.float32).reshape(20, 3)
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(y)], "id long, features array<float>").repartition(parts)
    assert np.allclose(gram_matrix(factors), y.T @ y)
    assert fold_in_users(spark.createDataFrame([], "user_id int, movie_id int, watch_count float"), factors).isEmpty()
