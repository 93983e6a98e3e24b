"""Whole training jobs: star ratings, retraining with other settings, bounded trending."""

import os

import pytest
from pyspark.sql import functions as F

from recflow.operators import factor_model as fm
from recflow.plans import data, reports, serving, training
from recflow.sources.workspace import fresh_dir


def test_star_ratings_are_learned_and_saved(spark, tiny):
    path = fresh_dir(spark, "rating-model")
    got = training.train_rating_model(spark, tiny, path).first()
    rows = [(r.user_id, r.movie_id, r.rating, r.split) for r in training._split(reports.rating_matrix(spark, tiny)).collect()]
    train = [r for r in rows if r[3] == "train"]
    users, movies = {r[0] for r in train}, {r[1] for r in train}
    scored = [r for r in rows if r[3] == "test" and r[0] in users and r[1] in movies]
    assert (got.pairs, got.train_pairs, got.test_pairs, got.scored_pairs) == (len(rows), len(train), len(rows) - len(train), len(scored))
    mean = sum(r[2] for r in train) / len(train)
    off = lambda pairs, answer: (sum((r[2] - answer(r)) ** 2 for r in pairs) / len(pairs)) ** 0.5
    assert got.baseline_rmse == pytest.approx(off(scored, lambda r: mean))
    vectors = [{r.id: r.features for r in side.collect()} for side in (fm.load(path).userFactors, fm.load(path).itemFactors)]
    answer = lambda r: sum(a * b for a, b in zip(vectors[0][r[0]], vectors[1][r[1]]))
    assert got.rmse == pytest.approx(off(scored, answer), abs=1e-4) and got.train_rmse == pytest.approx(off(train, answer), abs=1e-4)
    assert got.train_rmse <= off(train, lambda r: mean) + 0.15


def test_no_ratings_is_an_error(spark, tmp_path):
    spark.createDataFrame([("1", "2", "six", "5")], "userId string, movieId string, rating string, timestamp string").write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(ValueError):
        training.train_rating_model(spark, str(tmp_path))


def test_block_counts_reach_the_fit(spark, tiny, monkeypatch):
    asked = []
    estimator = fm.als_estimator
    monkeypatch.setattr(fm, "als_estimator", lambda **p: asked.append(p) or estimator(**p))
    training.als_factors(spark, tiny, user_blocks=3, item_blocks=2)
    training.train_model(spark, tiny, user_blocks=5, item_blocks=1)
    assert asked == [{"user_blocks": 3, "item_blocks": 2}, {"user_blocks": 5, "item_blocks": 1}]


def test_answers_come_from_the_model_saved_by_the_job(spark, tiny):
    path = fresh_dir(spark, "served-model")
    rows = serving.retrain_and_serve(spark, tiny, path, fmt="orc").collect()
    assert sorted(map(str, rows)) == sorted(map(str, serving.serve_requests(spark, tiny, path).collect()))
    folder = os.path.dirname(path)
    assert any(os.path.exists(f"{folder}/{d}/stream_watches") and any(f.endswith(".orc") for f in os.listdir(f"{folder}/{d}/stream_watches")) for d in os.listdir(folder))
    train = training.split_interactions(spark, tiny).where("split = 'train'")
    users, movies = ({r[0] for r in train.select(c).distinct().collect()} for c in ("user_id", "movie_id"))
    size = {"recommend_movies": len(movies), "popular_movies": len(movies), "recommend_users": len(users), "similar_users": len(users) - 1}
    want = {}
    for r in data.requests(spark, tiny).collect():
        known = {"recommend_movies": r.user_id in users, "similar_users": r.user_id in users, "recommend_users": r.movie_id in movies, "popular_movies": True}[r.action]
        if known and r.top_n > 0:
            want[r.request_id] = min(r.top_n, size[r.action])
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r.request_id, []).append(r)
    assert {i: len(answers) for i, answers in got.items()} == want
    assert all(a.score >= b.score for answers in got.values() for a, b in zip(answers, answers[1:]))
    with pytest.raises(FileNotFoundError):
        serving.serve_requests(spark, tiny, path + "-missing")


@pytest.mark.parametrize("since,until,days", [("2024-01-01T00:00:00Z", "2024-04-01T00:00:00Z", None), ("2024-01-05T00:00:00Z", "2024-01-07T00:00:00Z", 2), ("2019-01-01T00:00:00Z", "2019-02-01T00:00:00Z", 0)])
def test_a_range_of_days_has_their_trending_rows(spark, odd, since, until, days):
    table = reports.trending_bounded(spark, odd, since, until)
    whole = reports.trending_items(spark, odd).where((F.col("period_start") >= F.lit(since).cast("timestamp")) & (F.col("period_start") < F.lit(until).cast("timestamp")))
    got = sorted(map(tuple, table.collect()))
    assert got == sorted(map(tuple, whole.collect())) and (days is None or len({r[0] for r in got}) == days)
    read = {f.split("event_date=")[1][:10] for f in table.inputFiles() if "event_date=" in f}
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1][:200] and read is not None
