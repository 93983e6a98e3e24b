"""Answering recommendation questions from a factor model, many at once.

Each dashboard action becomes one distributed job over the whole request
log instead of one Spark round trip per request: the distinct keys asked
for are scored once with an exact top-k (k = the largest ``top_n`` asked),
and every request gets its own cut of its key's list. The titled answers
come from the model saved at ``model_path``, or else from the factor tables
in the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.concurrency import run_concurrently
from recflow.functions.formatting import round2
from recflow.functions.ids import clean_id
from recflow.operators import catalog as cat
from recflow.operators import factor_model as fm
from recflow.operators import interactions as ix
from recflow.operators import recommend as rec
from recflow.operators.co_watching import watched_together as _watched_together
from recflow.operators.fold_in import recommend_new_users as _recommend_new_users
from recflow.operators.ranking import uptake
from recflow.operators.routing import WATCHES
from recflow.plans import data
from recflow.plans.training import train, train_model
from recflow.sources import tables
from recflow.sources.workspace import fresh_dir, stored

RECOMMEND_MOVIES = "recommend_movies"
RECOMMEND_USERS = "recommend_users"
POPULAR_MOVIES = "popular_movies"
SIMILAR_USERS = "similar_users"


def _asked(requests: DataFrame, action: str, key: str | None) -> DataFrame:
    req = requests.where(F.col("action") == F.lit(action))
    if key:
        req = req.where(F.col(key).isNotNull())
    return req


def _largest_top_n(requests: DataFrame) -> int:
    """The largest list any request asks for: one small aggregate."""
    k = requests.agg(F.max("top_n")).first()[0]
    return int(k or 0)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# Output shapes of the titled answers.
RECOMMEND_TITLES_SCHEMA = ("request_id bigint, user_id bigint, rank int, movie_id int, title string, "
                           "predicted_rating double")
AUDIENCE_TITLES_SCHEMA = ("request_id bigint, movie_id bigint, title string, rank int, user_id int, "
                          "predicted_rating double")
POPULAR_TITLES_SCHEMA = "request_id bigint, rank int, movie_id int, title string, popularity_score double"
SIMILAR_USERS_SCHEMA = "request_id bigint, user_id bigint, rank int, similar_user_id bigint, similarity double"


def recommend_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best movies for each user asked about in recommend-movies requests."""
    users = _asked(data.requests(spark, data_dir), RECOMMEND_MOVIES, "user_id")
    return rec.recommend_for_users(users, data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), k)


def recommend_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best users for each movie asked about in recommend-users requests."""
    items = _asked(data.requests(spark, data_dir), RECOMMEND_USERS, "movie_id")
    return rec.recommend_for_items(items, data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), k)


def recommend_all_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best movies for every user of the model."""
    return rec.recommend_all_users(data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), k)


def item_audiences(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best users for every movie of the model."""
    return rec.item_audiences(data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), k)


def popular_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Movies ranked by their best single user's score, first n."""
    return rec.popular_items(data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), n)


def item_mean_affinity(spark: SparkSession, data_dir: str, k: int = 10, n: int = 10) -> DataFrame:
    """Movies ranked by the mean score of their k best users, first n."""
    return rec.item_mean_affinity(data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), k, n)


def known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user asked about by user-keyed requests, and whether the model knows it."""
    req = data.requests(spark, data_dir)
    asked = (req.where(F.col("action").isin(RECOMMEND_MOVIES, SIMILAR_USERS) & F.col("user_id").isNotNull())
             .select(F.col("user_id").cast("long").alias("user_id")).distinct())
    ids = data.user_factors(spark, data_dir).select(F.col("id").cast("long").alias("user_id"), F.lit(True).alias("_k"))
    return (asked.join(ids, "user_id", "left")
            .select("user_id", F.coalesce("_k", F.lit(False)).alias("known")))


def _active_recs(spark: SparkSession, data_dir: str, n_users: int = 5, n_movies: int = 5,
                 matrix: DataFrame | None = None) -> DataFrame:
    active = ix.active_users(matrix or data.matrix(spark, data_dir), n_users)
    return rec.recommend_for_active(active, data.user_factors(spark, data_dir),
                                    data.item_factors(spark, data_dir), n_movies)


def recommend_for_active(spark: SparkSession, data_dir: str, n_users: int = 5, n_movies: int = 5) -> DataFrame:
    """Five movies for each of the five most active users that have factors."""
    return _active_recs(spark, data_dir, n_users, n_movies)


def flagship_active_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled, rounded top-five recommendations for the five most active users."""
    recs = _active_recs(spark, data_dir)
    titled = cat.attach_titles(recs, cat.title_lookup(data.movies(spark, data_dir)), fallback="unknown")
    return titled.select("user_id", "rank", "movie_id", "title", round2("rating").alias("predicted_rating"))


def recommendation_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line of recommendations per active user."""
    return rec.digest(_active_recs(spark, data_dir))


def recommend_titles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each recommend-movies request answered with titles and rounded scores."""
    req = _asked(data.requests(spark, data_dir), RECOMMEND_MOVIES, "user_id")
    k = _largest_top_n(req)
    if k <= 0:
        return _empty(spark, RECOMMEND_TITLES_SCHEMA)
    lists = rec.recommend_for_users(req, data.user_factors(spark, data_dir, model_path), data.item_factors(spark, data_dir, model_path), k)
    lists = lists.withColumn("user_id", F.col("user_id").cast("long"))
    answers = rec.per_request(req.select("request_id", F.col("user_id").cast("long").alias("user_id"), "top_n"),
                              lists, "user_id")
    titled = cat.attach_titles(answers, cat.title_lookup(data.movies(spark, data_dir)), fallback="unknown")
    return titled.select("request_id", "user_id", "rank", "movie_id", "title",
                         round2("rating").alias("predicted_rating"))


def audience_titles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each recommend-users request answered with the movie's title and its best users."""
    req = _asked(data.requests(spark, data_dir), RECOMMEND_USERS, "movie_id")
    k = _largest_top_n(req)
    if k <= 0:
        return _empty(spark, AUDIENCE_TITLES_SCHEMA)
    lists = rec.recommend_for_items(req, data.user_factors(spark, data_dir, model_path), data.item_factors(spark, data_dir, model_path), k)
    lists = lists.withColumn("movie_id", F.col("movie_id").cast("long"))
    answers = rec.per_request(req.select("request_id", F.col("movie_id").cast("long").alias("movie_id"), "top_n"),
                              lists, "movie_id")
    titled = cat.attach_titles(answers, cat.title_lookup(data.movies(spark, data_dir)))
    return titled.select("request_id", "movie_id", "title", "rank", "user_id",
                         round2("rating").alias("predicted_rating"))


def popular_titles(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each popular-movies request answered with the top movies by best single-user score."""
    req = _asked(data.requests(spark, data_dir), POPULAR_MOVIES, None)
    k = _largest_top_n(req)
    if k <= 0:
        return _empty(spark, POPULAR_TITLES_SCHEMA)
    top = rec.popular_items(data.user_factors(spark, data_dir, model_path), data.item_factors(spark, data_dir, model_path), k)
    answers = rec.expand_ranks(req.select("request_id", "top_n")).join(F.broadcast(top), "rank", "inner")  # at most the largest top_n rows
    titled = cat.attach_titles(answers, cat.title_lookup(data.movies(spark, data_dir)))
    return titled.select("request_id", "rank", "movie_id", "title",
                         round2("popularity_score").alias("popularity_score"))


def similar_users(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each similar-users request answered with the nearest users by cosine of factors."""
    req = _asked(data.requests(spark, data_dir), SIMILAR_USERS, "user_id")
    k = _largest_top_n(req)
    if k <= 0:
        return _empty(spark, SIMILAR_USERS_SCHEMA)
    lists = rec.similar_users(req, data.user_factors(spark, data_dir, model_path), k)
    answers = rec.per_request(req.select("request_id", F.col("user_id").cast("long").alias("user_id"), "top_n"),
                              lists, "user_id")
    return answers.select("request_id", "user_id", "rank", "similar_user_id", "similarity")


def similar_users_all(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cosine neighbours of every user of the model."""
    return rec.similar_users_all(data.user_factors(spark, data_dir), k)


SERVE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("rank", T.IntegerType(), False),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("other_user_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("score", T.DoubleType(), True),
])


def answer_requests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """All four dashboard actions answered in one result shape.

    The four answers are planned (and their small sizing jobs run) at the
    same time; the union then runs as one job.
    """
    null_long = F.lit(None).cast("long")
    titles, audience, popular_, similar_ = run_concurrently([
        lambda: recommend_titles(spark, data_dir, model_path), lambda: audience_titles(spark, data_dir, model_path),
        lambda: popular_titles(spark, data_dir, model_path), lambda: similar_users(spark, data_dir, model_path)])
    movies = titles.select(
        "request_id", F.lit(RECOMMEND_MOVIES).alias("action"), "rank", F.col("movie_id").cast("long"),
        "user_id", null_long.alias("other_user_id"), "title", F.col("predicted_rating").alias("score"))
    audiences = audience.select(
        "request_id", F.lit(RECOMMEND_USERS).alias("action"), "rank", "movie_id",
        F.col("user_id").cast("long"), null_long.alias("other_user_id"), "title",
        F.col("predicted_rating").alias("score"))
    popular = popular_.select(
        "request_id", F.lit(POPULAR_MOVIES).alias("action"), "rank", F.col("movie_id").cast("long"),
        null_long.alias("user_id"), null_long.alias("other_user_id"), "title",
        F.col("popularity_score").alias("score"))
    similar = similar_.select(
        "request_id", F.lit(SIMILAR_USERS).alias("action"), "rank", null_long.alias("movie_id"),
        "user_id", F.col("similar_user_id").alias("other_user_id"), F.lit(None).cast("string").alias("title"),
        round2("similarity").alias("score"))
    return movies.unionByName(audiences).unionByName(popular).unionByName(similar)


def serve_requests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Answer the whole request log and write the answers as a table."""
    path = fresh_dir(spark, "answers")
    answer_requests(spark, data_dir, model_path).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def smoke_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model smoke check as one table of report lines.

    Sections: 'recommendations' (one digest line per active user), 'history'
    (the most active user's earliest views) and 'item_scores' (movies with
    the highest mean score over their best users).
    """
    path = fresh_dir(spark, "views")  # the messages are read and parsed once for all sections
    data.views(spark, data_dir).write.mode("overwrite").parquet(path)
    views = spark.read.parquet(path)
    matrix = ix.clean_interactions(views)
    recs, affinity = run_concurrently([
        lambda: _active_recs(spark, data_dir, matrix=matrix),
        lambda: rec.item_mean_affinity(data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), 10, 10),
    ])
    digest = rec.digest(recs).select(F.lit("recommendations").alias("section"), "user_id",
                                     F.lit(None).cast("int").alias("rank"), F.col("digest").alias("line"))
    top_user = ix.active_users(matrix, 1).select("user_id")
    hist = ix.user_history(views, 10, top_user).select(
        F.lit("history").alias("section"), "user_id", "rank",
        F.format_string("Movie %s at %s", F.col("movie_id"), F.coalesce(F.col("watch_time"), F.lit("?"))).alias("line"))
    items = affinity.select(
        F.lit("item_scores").alias("section"), F.lit(None).cast("int").alias("user_id"), "rank",
        F.format_string("Movie %d (%.4f)", F.col("movie_id"), F.col("mean_score")).alias("line"))
    return digest.unionByName(hist).unionByName(items)


END_TO_END_SCHEMA = "request_id bigint, rank int, movie_id int, title string, predicted_rating double"


def end_to_end_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw messages to titled answers: route, train, save, recommend.

    The three event tables are written, the model is trained on the view
    table's train pairs and saved, and each recommend-movies request whose
    user was trained on gets its top movies by the trained model.
    """
    root = fresh_dir(spark, "events")
    paths = tables.write_event_tables(data.messages(spark, data_dir), root)
    model_path = fresh_dir(spark, "model")
    train(spark, paths[WATCHES.table], model_path)
    model = fm.load(model_path, spark)
    req = _asked(data.requests(spark, data_dir), RECOMMEND_MOVIES, "user_id")
    k = _largest_top_n(req)
    if k <= 0:
        return _empty(spark, END_TO_END_SCHEMA)
    lists = rec.recommend_for_users(req, model.userFactors, model.itemFactors, k)
    lists = lists.withColumn("user_id", F.col("user_id").cast("long"))
    answers = rec.per_request(req.select("request_id", F.col("user_id").cast("long").alias("user_id"), "top_n"),
                              lists, "user_id")
    titled = cat.attach_titles(answers, cat.title_lookup(data.movies(spark, data_dir)), fallback="unknown")
    return titled.select("request_id", "rank", "movie_id", "title",
                         F.col("rating").cast("double").alias("predicted_rating"))




def recommend_new_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Titled movies for users who watched something but joined after the model was trained."""
    recs = _recommend_new_users(data.matrix(spark, data_dir), data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), k)
    titled = cat.attach_titles(recs, cat.title_lookup(data.movies(spark, data_dir)), fallback="unknown")
    return titled.select("user_id", "rank", "movie_id", "title", "rating")


def retrain_and_serve(spark: SparkSession, data_dir: str, model_path: str | None = None, *, fmt: str = "parquet", **als_params) -> DataFrame:
    """Train on the message log, save the model, and answer the request log from what was saved.

    The event tables are written in format ``fmt``. The model replaces an earlier one at
    ``model_path``; without it, it goes to a new work folder. Requests about users or
    movies that the train pairs lack give no rows.
    """
    model_path = model_path or fresh_dir(spark, "model")
    train_model(spark, data_dir, model_path, fmt=fmt, **als_params)
    return serve_requests(spark, data_dir, model_path)


def similar_users_all_large(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cosine neighbours of every user of a model with millions of users."""
    return rec.similar_users_all(data.table(spark, data_dir, "audience_factors"), k)


def recommendation_uptake(spark: SparkSession, data_dir: str, within: str = "7 days") -> DataFrame:
    """How often users went on to watch what recommend-movies requests showed them, by rank."""
    asked = data.requests(spark, data_dir).select("request_id", "asked_at")
    entries = recommend_titles(spark, data_dir).select("request_id", F.col("user_id").cast("int"), "movie_id", "rank").join(asked, "request_id")
    views = data.views(spark, data_dir).select(clean_id("user_id").alias("user_id"), clean_id("movie_id").alias("movie_id"), "event_time")
    return uptake(entries, views.where("user_id is not null and movie_id is not null and event_time is not null"), within)


def watched_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every movie, the titled movies that its viewers also watched."""
    pairs = stored(data.matrix(spark, data_dir).select("user_id", "movie_id"), "viewers")
    titled = cat.attach_titles(_watched_together(pairs, n), cat.title_lookup(data.movies(spark, data_dir)), id_col="other_movie_id")
    return titled.select("movie_id", "rank", "other_movie_id", "title", "users", "similarity")
