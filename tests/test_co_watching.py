"""Movies watched by the same users, against plain Python."""

import random
from itertools import permutations

import pytest

from recflow.operators import co_watching


def plain(pairs, k):
    viewers = {}
    for user, movie in pairs:
        viewers.setdefault(movie, set()).add(user)
    scored = {}
    for a, b in permutations(viewers, 2):
        both = len(viewers[a] & viewers[b])
        if both:
            scored.setdefault(a, []).append((-both / len(viewers[a] | viewers[b]), b, both))
    return {(a, rank, b, both, -s) for a, found in scored.items() for rank, (s, b, both) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("sizes", [{}, {"block_movies": 7}, {"block_movies": 7, "task_views": 50}, {"task_views": 40}])
def test_blocks_and_shares_change_nothing(spark, monkeypatch, sizes):
    monkeypatch.setattr(co_watching, "PAIRS_LISTED", 13)
    rng = random.Random(3)
    pairs = {(user, min(int(rng.expovariate(0.15)), 40) - 2) for user in range(60) for _ in range(rng.choice([1, 3, 8]))}
    pairs |= {(1000, movie) for movie in range(-2, 39)}  # watched everything
    pairs |= {(1001, 99)}  # watched one movie, which nobody else did
    df = spark.createDataFrame(sorted(pairs), "user_id int, movie_id int").repartition(3)
    found = [tuple(r) for r in co_watching.watched_together(df, 4, **sizes).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(pairs, 4)
    assert not any(99 in (r[0], r[2]) for r in found)


def test_without_views(spark):
    assert co_watching.watched_together(spark.createDataFrame([], "user_id int, movie_id int")).collect() == []


def test_pairs_of_movies_are_not_shuffled(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "user_id int, movie_id int")
    plan = co_watching.watched_together(pairs)._jdf.queryExecution().executedPlan().toString()
    counting = plan.index("FlatMapGroupsInArrow")
    assert "Exchange" not in plan[:counting] and "Exchange" in plan[counting:]
