"""Scoring given (user, movie) pairs with factor tables, and held-out error.

A pair's score is the dot product of the user's and the movie's factor
vectors, as a float. Pairs whose user or movie has no factor row get no
score. Scoring is two equi-joins: the user side is shuffled with the pairs
(it grows with the data), and the movie side, bounded by the catalog, is
broadcast by the planner when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.functions.vectors import float_dot
from recflow.operators.interactions import ranked_top


def factor_frame(factors: DataFrame, id_name: str) -> DataFrame:
    return factors.select(F.col("id").cast("int").alias(id_name), F.col("features"))


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Pairs with ``prediction``; pairs that cannot be scored, NaN or null, are dropped."""
    u = factor_frame(user_factors, "user_id").withColumnRenamed("features", "_uf")
    i = factor_frame(item_factors, "movie_id").withColumnRenamed("features", "_if")
    scored = (pairs.join(u, "user_id", "inner").join(i, "movie_id", "inner")
              .withColumn("prediction", float_dot("_uf", "_if"))
              .drop("_uf", "_if"))
    return scored.where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))


def rmse_report(split: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """One row: test_pairs, scored_pairs, rmse (null when nothing is scored).

    Test pairs are marked scorable with left joins on the factor ids, so the
    three numbers come from one aggregation.
    """
    test = split.where(F.col("split") == "test").drop("split")
    u = factor_frame(user_factors, "user_id").withColumnRenamed("features", "_uf")
    i = factor_frame(item_factors, "movie_id").withColumnRenamed("features", "_if")
    joined = (test.join(u, "user_id", "left").join(i, "movie_id", "left")
              .withColumn("prediction", F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(),
                                               float_dot("_uf", "_if"))))
    err = F.pow(F.col("prediction").cast("double") - F.col("watch_count").cast("double"), 2)
    return joined.agg(
        F.count(F.lit(1)).alias("test_pairs"),
        F.count("prediction").alias("scored_pairs"),
        F.sqrt(F.avg(err)).alias("rmse"),
    )


def top_predictions(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest predictions, ties by smaller user then movie id."""
    ranked = ranked_top(scored, [F.desc("prediction"), F.asc("user_id"), F.asc("movie_id")], n)
    return ranked.select("rank", "user_id", "movie_id", "watch_count", "prediction")
