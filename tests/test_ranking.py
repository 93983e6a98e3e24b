"""Ranking measures against plain Python."""

from math import isclose, log2

from recflow.operators.ranking import evaluate_ranking
from recflow.plans import data, serving, training


def plain_measures(split, lists, known, k=10):
    relevant, watched = {}, {}
    for user, movie, count, side in split:
        if side == "test" and user in known:
            relevant.setdefault(user, set()).add(movie)
        elif side == "train":
            watched[movie] = watched.get(movie, 0) + count
    popular = sorted(watched, key=lambda m: (-watched[m], m))[:k]
    out = {}
    for name, list_of in (("model", lambda u: lists.get(u, [])), ("most_watched", lambda u: popular)):
        rows = []
        for user, movies in relevant.items():
            hits = [rank for rank, m in enumerate(list_of(user), 1) if m in movies]
            best = sum(1 / log2(r + 1) for r in range(1, min(k, len(movies)) + 1))
            rows.append((len(hits) / k, len(hits) / len(movies), sum(1 / log2(r + 1) for r in hits) / best))
        out[name] = (len(rows), *(sum(c) / len(rows) for c in zip(*rows))) if rows else (0, None, None, None)
    return out


def same(rows, want):
    got = {r.list: tuple(r)[1:] for r in rows}
    assert got.keys() == want.keys()
    assert all(a == b or isclose(a, b, rel_tol=1e-9) for name in want for a, b in zip(got[name], want[name])), (got, want)


def test_measures_of_the_saved_model(spark, odd):
    split = [tuple(r) for r in training.split_interactions(spark, odd).select("user_id", "movie_id", "watch_count", "split").collect()]
    lists = {}
    for r in sorted(serving.recommend_all_users(spark, odd).collect(), key=lambda r: r.rank):
        lists.setdefault(r.user_id, []).append(r.movie_id)
    known = {r.id for r in data.user_factors(spark, odd).collect()}
    same(training.evaluate_ranking(spark, odd).collect(), plain_measures(split, lists, known))


def test_perfect_lists_unknown_users_and_nobody(spark):
    split = [(1, 10, 3.0, "test"), (1, 11, 1.0, "test"), (2, 12, 1.0, "test"), (3, 10, 1.0, "test"), (2, 10, 5.0, "train"), (3, 13, 5.0, "train"), (9, 10, 1.0, "test")]
    lists = {1: [10, 11], 2: [13, 12], 4: [10]}
    pairs = spark.createDataFrame(split, "user_id int, movie_id int, watch_count float, split string")
    rows = spark.createDataFrame([(u, r, m) for u, l in lists.items() for r, m in enumerate(l, 1)], "user_id int, rank int, movie_id int")
    known = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id int")
    same(evaluate_ranking(pairs, rows, known, 2).collect(), plain_measures(split, lists, {1, 2, 3, 4}, 2))
    same(evaluate_ranking(pairs, rows, known.limit(0), 2).collect(), {"model": (0, None, None, None), "most_watched": (0, None, None, None)})
    same(evaluate_ranking(pairs, rows.limit(0), known, 2).collect(), plain_measures(split, {}, {1, 2, 3, 4}, 2))
