"""How well ranked movie lists find the movies that users watched but the model did not see.

An error in watch counts says little about a model that only has to put the right movies
first. These measures look at the lists themselves: which of the listed movies are
relevant, and how far up they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.operators.interactions import movie_views, ranked_top
from recflow.operators.topk import blocked_top_k

MEASURES = ("precision", "recall", "ndcg")


def discount(rank: Column) -> Column:
    """What a hit at this rank is worth."""
    return 1 / F.log2(rank + 1)


def ideal_gain(relevant: Column, k: int) -> Column:
    """The worth of a list of ``k`` that starts with all relevant movies, or with as many as fit."""
    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.least(relevant, F.lit(k).cast("long"))), F.lit(0.0), lambda total, rank: total + discount(rank))


def most_watched(train: DataFrame, k: int = 10) -> DataFrame:
    """rank, movie_id: the list that everybody gets without a model."""
    return ranked_top(movie_views(train), [F.desc("views"), F.asc("movie_id")], k).select("rank", "movie_id")


def judge_lists(hits: DataFrame, relevant: DataFrame, names: list[str], k: int = 10) -> DataFrame:
    """list, users, precision, recall, ndcg: means over all users of ``relevant``, one row for each of ``names``.

    ``hits`` has ``list``, ``user_id`` and ``rank`` of each listed movie that is relevant for its
    user, ``relevant`` has ``user_id`` and ``relevant``, how many movies are. A user without
    hits counts with zeros. Without users there is nothing to measure: 0 and nulls.
    """
    users = relevant.agg(F.count("*").alias("users"))
    judged = hits.join(relevant, "user_id").groupBy("list").agg(
        (F.count("*") / k).alias("precision"), F.sum(1 / F.col("relevant")).alias("recall"),
        F.sum(discount(F.col("rank")) / ideal_gain(F.col("relevant"), k)).alias("ndcg"))
    every = hits.sparkSession.createDataFrame([(n,) for n in names], "list string")
    mean = lambda total: F.when(F.col("users") > 0, F.coalesce(total, F.lit(0.0)) / F.col("users")).alias(total)
    return every.join(judged, "list", "left").crossJoin(F.broadcast(users)).select("list", "users", *map(mean, MEASURES))  # users is one row


def evaluate_ranking(split: DataFrame, lists: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """The measures of the model's ``lists`` and, beside them, of the most watched movies.

    ``split`` is the view matrix with its train and test pairs; the test pairs of a user are
    its relevant movies. Only users of ``known`` are judged, by either list.
    """
    test = split.where("split = 'test'").select("user_id", "movie_id").join(known.select("user_id"), "user_id", "left_semi")
    relevant = test.groupBy("user_id").agg(F.count("*").alias("relevant"))
    of_model = test.join(lists.select("user_id", "movie_id", "rank"), ["user_id", "movie_id"])
    of_all = test.join(F.broadcast(most_watched(split.where("split = 'train'"), k)), "movie_id")  # k rows
    hits = of_model.select(F.lit("model").alias("list"), "user_id", "rank").unionByName(of_all.select(F.lit("most_watched").alias("list"), "user_id", "rank"))
    return judge_lists(hits, relevant, ["model", "most_watched"], k)


def unseen_lists(seen: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """``user_id``, ``rank``, ``movie_id``: each user's k best movies without those that it has seen.

    ``seen`` has a ``user_id`` and its ``movie_ids`` in each row, and only these users get lists.
    Equal scores go by the smaller movie id.
    """
    users = user_factors.select(F.col("id").cast("int").alias("user_id"), "features").join(seen, "user_id")
    best = blocked_top_k(users, "user_id", "features", item_factors, "id", "features", k, metric="exact dot", skip="movie_ids")
    return best.select(F.col("key_id").cast("int").alias("user_id"), "rank", F.col("match_id").cast("int").alias("movie_id"))


def uptake(entries: DataFrame, views: DataFrame, within: str = "7 days") -> DataFrame:
    """rank, shown, watched, share: how often users watched what they were shown, by its place in the list.

    ``entries`` has ``user_id``, ``movie_id``, ``rank`` and ``asked_at``; ``views`` clean ids and
    ``event_time``. An entry was watched if its user has a view of its movie from then on and less than
    ``within`` later. Repeated views count once, and one view counts for each entry that it fits.
    """
    times = views.groupBy("user_id", "movie_id").agg(F.collect_set("event_time").alias("times"))
    fits = F.exists("times", lambda t: (t >= F.col("asked_at")) & (t < F.col("asked_at") + F.expr(f"interval {within}")))
    judged = entries.join(times, ["user_id", "movie_id"], "left").groupBy("rank").agg(F.count("*").alias("shown"), F.count_if(fits).alias("watched"))
    return judged.select("rank", "shown", "watched", (F.col("watched") / F.col("shown")).alias("share"))
