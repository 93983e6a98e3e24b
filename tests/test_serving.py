"""Composed serving jobs: the request log in one shape, and the end-to-end job's laws."""

import os

from pyspark.sql import functions as F

from recflow.operators import factor_model
from recflow.plans import serving, training
from tests.conftest import data_root


def test_serve_requests_is_the_union_of_the_four_answers(spark):
    d = os.path.join(data_root(), "odd")
    served = serving.serve_requests(spark, d)
    key = lambda r: tuple((x is None, x) for x in r)
    got = sorted((tuple(r) for r in served.collect()), key=key)
    want = sorted((tuple(r) for r in serving.answer_requests(spark, d).collect()), key=key)
    assert got == want
    by_action = {r.action: r.n for r in served.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_action.get("recommend_movies", 0) == serving.recommend_titles(spark, d).count()
    assert by_action.get("similar_users", 0) == serving.similar_users(spark, d).count()
    assert served.where((F.col("action") == "similar_users") & F.col("title").isNotNull()).count() == 0
    assert served.groupBy("request_id", "rank").count().where("count > 1").count() == 0


def test_end_to_end_laws(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = serving.end_to_end_recommendations(spark, d).collect()
    split = training.split_interactions(spark, d).where("split = 'train'")
    train_users = {r.user_id for r in split.select("user_id").distinct().collect()}
    train_movies = split.select("movie_id").distinct().count()
    req = {r.request_id: r for r in spark.read.parquet(f"{d}/requests.parquet")
           .where("action = 'recommend_movies' and user_id is not null").collect()}
    per = {}
    for r in out:
        per.setdefault(r.request_id, []).append(r)
    assert set(per) == {i for i, q in req.items() if q.user_id in train_users}
    for rid, rows in per.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(req[rid].top_n, train_movies) + 1))
        assert len({r.movie_id for r in rows}) == len(rows)
        assert all(a.predicted_rating >= b.predicted_rating for a, b in zip(rows, rows[1:]))
        assert all(r.title for r in rows)


def test_requests_are_served_from_a_model_at_a_named_path(spark, tmp_path):
    d, path = os.path.join(data_root(), "sf0.001"), str(tmp_path / "model")
    for _ in range(2):  # the second training replaces the first model
        training.train_model(spark, d, path)
    known = {r.id for r in factor_model.load(path, spark).userFactors.collect()}
    asked = {r.user_id for r in spark.read.parquet(f"{d}/requests.parquet").where("action = 'recommend_movies' and user_id is not null and top_n > 0").collect()}
    answered = {r.user_id for r in serving.recommend_titles(spark, d, path).collect()}
    assert answered == asked & known and answered


def test_smoke_report_has_all_sections(spark):
    rows = serving.smoke_report(spark, os.path.join(data_root(), "sf0.001")).collect()
    sections = {s: [r for r in rows if r.section == s] for s in ("recommendations", "history", "item_scores")}
    assert len(rows) == sum(map(len, sections.values())) and all(sections.values())
    assert [r.rank for r in sorted(sections["item_scores"], key=lambda r: r["rank"])] == list(range(1, 11))
    assert len({r.user_id for r in sections["history"]}) == 1
