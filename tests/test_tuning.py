"""Choosing model settings by held-out views, against plain Python."""

from math import isclose, log2

import pytest
from pyspark.sql import functions as F

from recflow.operators import factor_model as fm
from recflow.operators.ranking import unseen_lists
from recflow.plans import training
from recflow.sources.workspace import fresh_dir


def plain_ndcg(split, score, k=10):
    """The mean over users with both kinds of pairs; ``score`` tells a movie's score for a user."""
    sides = {"train": {}, "test": {}}
    for user, movie, _, side in split:
        sides[side].setdefault(user, set()).add(movie)
    movies = set().union(*sides["train"].values())
    values = []
    for user in sides["train"].keys() & sides["test"].keys():
        relevant = sides["test"][user]
        best = sorted(movies - sides["train"][user], key=lambda m: (-score(user, m), m))[:k]
        ideal = sum(1 / log2(r + 1) for r in range(1, min(k, len(relevant)) + 1))
        values.append(sum(1 / log2(r + 1) for r, m in enumerate(best, 1) if m in relevant) / ideal)
    return len(values), sum(values) / len(values)


def test_settings_are_judged_and_the_best_is_saved(spark, tiny):
    path = fresh_dir(spark, "tuned")
    rows = training.tune_model(spark, tiny, path, ranks=(3, 2), alphas=(1.0, 5.0)).collect()
    assert [(r["rank"], r.alpha) for r in rows] == [(2, 1.0), (2, 5.0), (3, 1.0), (3, 5.0)]
    split = [tuple(r) for r in training.split_interactions(spark, tiny).select("user_id", "movie_id", "watch_count", "split").collect()]
    views = {}
    for _, movie, count, side in split:
        if side == "train":
            views[movie] = views.get(movie, 0) + count
    users, baseline = plain_ndcg(split, lambda user, movie: views[movie])
    assert all(r.users == users and isclose(r.baseline_ndcg, baseline, rel_tol=1e-9) for r in rows)
    chosen, = (r for r in rows if r.chosen)
    assert chosen.ndcg == max(r.ndcg for r in rows)
    saved = fm.load(path, spark)
    assert saved.rank == chosen["rank"]
    assert {r.id for r in saved.userFactors.collect()} == {s[0] for s in split}


def test_lists_leave_out_what_a_user_has_seen(spark):
    movies = spark.createDataFrame([(5, [1.0]), (3, [1.0]), (9, [4.0]), (7, [-1.0])], "id int, features array<float>")
    users = spark.createDataFrame([(1, [1.0]), (2, [-1.0]), (3, [1.0]), (4, [1.0])], "id int, features array<float>")
    seen = spark.createDataFrame([(1, [9, 1000]), (2, []), (3, [3, 5, 7, 9])], "user_id int, movie_ids array<int>")
    lists = unseen_lists(seen, users, movies, 3).groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id"))).alias("l"))
    assert {r.user_id: [m.movie_id for m in r.l] for r in lists.collect()} == {1: [3, 5, 7], 2: [7, 3, 5]}


def test_nobody_to_judge_by_and_nothing_to_learn_from(spark, monkeypatch):
    pairs = lambda rows: lambda *_: spark.createDataFrame(rows, "user_id int, movie_id int, watch_count float")
    monkeypatch.setattr(training, "_split", lambda matrix: matrix.withColumn("split", F.lit("train")))
    monkeypatch.setattr(training.data, "matrix", pairs([(1, 1, 1.0), (2, 1, 1.0), (2, 3, 2.0)]))
    rows = training.tune_model(spark, "", ranks=(2, 1), alphas=(2.0, 1.0)).collect()
    assert [(r.users, r.ndcg, r.baseline_ndcg) for r in rows] == [(0, None, None)] * 4
    assert [(r["rank"], r.alpha) for r in rows if r.chosen] == [(1, 1.0)]
    monkeypatch.setattr(training.data, "matrix", pairs([]))
    with pytest.raises(ValueError):
        training.tune_model(spark, "")
