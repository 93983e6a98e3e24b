"""Best-rated movies and what users made of recommendations, against plain Python."""

from datetime import timedelta

import pytest

from recflow.functions.ids import clean_id
from recflow.plans import data, reports, serving


def test_top_rated_movies_of_every_genre(spark, odd):
    matrix = [(r.movie_id, r.rating) for r in reports.rating_matrix(spark, odd).collect()]
    overall, rated = sum(r for _, r in matrix) / len(matrix), {}
    for movie, rating in matrix:
        rated.setdefault(movie, []).append(rating)
    titles = {r.movie_id: r.title for r in reports.title_lookup(spark, odd).collect()}
    genres = {}
    for r in data.movies(spark, odd).withColumn("id", clean_id("movieId")).collect():
        for genre in (r.genres or "").split("|"):
            if r.id in rated and genre.strip(" ") not in ("", "(no genres listed)"):
                genres.setdefault(genre.strip(" "), set()).add(r.id)
    want = {}
    for genre, movies in genres.items():
        score = {m: round((sum(rated[m]) + 25 * overall) / (len(rated[m]) + 25), 6) for m in movies}
        for rank, m in enumerate(sorted(movies, key=lambda m: (-score[m], -len(rated[m]), m))[:10], 1):
            want[genre, rank] = (m, titles.get(m) or f"Movie {m}", len(rated[m]), pytest.approx(sum(rated[m]) / len(rated[m])), pytest.approx(score[m], abs=1.1e-6))
    got = {(r.genre, r["rank"]): tuple(r)[2:] for r in reports.top_rated_by_genre(spark, odd).collect()}
    assert got == want and len(got) > 50


def test_uptake_by_rank(spark, odd):
    asked = {r.request_id: r.asked_at for r in data.requests(spark, odd).collect()}
    views = {}
    for r in data.views(spark, odd).withColumn("user_id", clean_id("user_id")).withColumn("movie_id", clean_id("movie_id")).collect():
        if r.event_time is not None:
            views.setdefault((r.user_id, r.movie_id), []).append(r.event_time)
    want = {}
    for r in serving.recommend_titles(spark, odd).collect():
        at, counts = asked[r.request_id], want.setdefault(r["rank"], [0, 0])
        counts[0] += 1
        counts[1] += any(at <= t < at + timedelta(days=7) for t in views.get((r.user_id, r.movie_id), []))
    got = {r["rank"]: (r.shown, r.watched, r.share) for r in serving.recommendation_uptake(spark, odd).collect()}
    assert got == {rank: (n, k, k / n) for rank, (n, k) in want.items()} and any(k for _, k in want.values())
