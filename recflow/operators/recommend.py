"""Recommendation answers from factor tables, as DataFrames in and out.

Scores are dot products of user and movie factors. Every answer here is an
exact top-k: score descending, then the other id ascending, computed by
``topk.blocked_top_k`` so no (user, movie) pair is ever materialised as a
row. The movie side is bounded by the catalog and is the side broadcast
when users are keyed; when movies are keyed, the users stream and only
k candidates per movie per task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.operators.neighbours import approximate_neighbours
from recflow.functions.formatting import digest_entry
from recflow.functions.vectors import norm
from recflow.operators.interactions import ranked_top
from recflow.operators.topk import blocked_top_k, paired_top_k


def _ids(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.select(F.col(col).cast("long").alias(name)).where(F.col(name).isNotNull()).distinct()


def recommend_for_users(users: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                        k: int = 10, *, user_col: str = "user_id") -> DataFrame:
    """user_id, rank, movie_id, rating: the k best movies for each requested user.

    ``users`` may repeat ids; each gets one list. Users without factors give
    no rows. Watched movies stay in.
    """
    wanted = _ids(users, user_col, "id")
    known = user_factors.join(wanted, "id", "left_semi")
    return recommend_all_users(known, item_factors, k)


def recommend_all_users(user_factors: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """The k best movies for every user of the factor table."""
    res = blocked_top_k(user_factors, "id", "features", item_factors, "id", "features", k, by="stream")
    return res.select(F.col("key_id").cast("int").alias("user_id"), "rank",
                      F.col("match_id").cast("int").alias("movie_id"), F.col("score").alias("rating"))


def item_audiences(user_factors: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """movie_id, rank, user_id, rating: the k best users for every movie."""
    res = blocked_top_k(user_factors, "id", "features", item_factors, "id", "features", k, by="side")
    return res.select(F.col("key_id").cast("int").alias("movie_id"), "rank",
                      F.col("match_id").cast("int").alias("user_id"), F.col("score").alias("rating"))


def recommend_for_items(items: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                        k: int = 10, *, item_col: str = "movie_id") -> DataFrame:
    """The k best users for each requested movie; unknown movies give no rows."""
    wanted = _ids(items, item_col, "id")
    return item_audiences(user_factors, item_factors.join(wanted, "id", "left_semi"), k)


def popularity(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """movie_id, popularity_score: each movie's best single-user score, 0 with no users."""
    best = item_audiences(user_factors, item_factors, 1).select("movie_id", F.col("rating").alias("best"))
    movies = item_factors.select(F.col("id").cast("int").alias("movie_id"))
    return (movies.join(best, "movie_id", "left")
            .select("movie_id", F.coalesce("best", F.lit(0.0).cast("float")).alias("popularity_score")))


def popular_items(user_factors: DataFrame, item_factors: DataFrame, n: int = 10) -> DataFrame:
    """rank, movie_id, popularity_score: all movies ranked before the cut, first ``n``."""
    ranked = ranked_top(popularity(user_factors, item_factors),
                        [F.desc("popularity_score"), F.asc("movie_id")], n)
    return ranked.select("rank", "movie_id", "popularity_score")


def item_mean_affinity(user_factors: DataFrame, item_factors: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """rank, movie_id, mean_score: movies by the mean score of their k best users."""
    aud = item_audiences(user_factors, item_factors, k)
    means = aud.groupBy("movie_id").agg(F.avg(F.col("rating").cast("double")).alias("mean_score"))
    movies = item_factors.select(F.col("id").cast("int").alias("movie_id"))
    scored = movies.join(means, "movie_id", "left")
    ranked = ranked_top(scored, [F.col("mean_score").desc_nulls_last(), F.asc("movie_id")], n)
    return ranked.select("rank", "movie_id", "mean_score")


def recommend_for_active(active: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                         k: int = 5) -> DataFrame:
    """The k best movies for each active user that has factors; no substitutes."""
    return recommend_for_users(active, user_factors, item_factors, k)


def digest(recs: DataFrame) -> DataFrame:
    """user_id, digest: 'Movie <id> (<score>)' entries in rank order, joined by ', '.

    Each list holds a handful of entries, so collecting it per user is bounded.
    """
    entries = recs.select("user_id", "rank", digest_entry("movie_id", "rating").alias("entry"))
    return (entries.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "entry"))).alias("e"))
            .select("user_id", F.array_join(F.transform("e", lambda x: x["entry"]), ", ").alias("digest")))


def nonzero(factors: DataFrame) -> DataFrame:
    return factors.where(norm("features") > 0)


def similar_users(users: DataFrame, user_factors: DataFrame, k: int = 5, *,
                  user_col: str = "user_id") -> DataFrame:
    """user_id, rank, similar_user_id, similarity: cosine neighbours of requested users.

    Users and neighbours with zero vectors are left out and a user is never
    its own neighbour. Requested users grow with the request log, so they are
    compared with all users block by block on the executors.
    """
    candidates = nonzero(user_factors)
    wanted = candidates.join(_ids(users, user_col, "id"), "id", "left_semi")
    res = paired_top_k(wanted, candidates, k)
    return res.select(F.col("key_id").alias("user_id"), "rank",
                      F.col("match_id").alias("similar_user_id"), F.col("score").alias("similarity"))


def similar_users_all(user_factors: DataFrame, k: int = 5, **options) -> DataFrame:
    """Cosine neighbours for every user with a non-zero vector, by hyperplane buckets at every size."""
    return approximate_neighbours(user_factors, k, **options)


def per_request(requests: DataFrame, lists: DataFrame, key: str) -> DataFrame:
    """Cut each request's copy of its key's ranked list to the request's top_n."""
    return (requests.join(lists, key, "inner")
            .where(F.col("rank") <= F.col("top_n")))


def expand_ranks(requests: DataFrame) -> DataFrame:
    """One row per (request, rank) for rank 1..top_n; a top_n below 1 gives no rows."""
    n = F.col("top_n").cast("int")
    return requests.withColumn("rank", F.explode(F.when(n >= 1, F.sequence(F.lit(1), n))))


__all__ = [
    "recommend_for_users", "recommend_all_users", "item_audiences", "recommend_for_items",
    "popularity", "popular_items", "item_mean_affinity", "recommend_for_active", "digest",
    "similar_users", "similar_users_all", "per_request", "expand_ranks",
]
