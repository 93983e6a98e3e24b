"""Recommendations for users that the factor model was not trained on.

A trained implicit-feedback model fixes the movies' vectors. A new user's vector is the
one that training would give it if only that user changed: it minimises

    sum over all movies of c * (p - x.y)^2  +  reg * n * |x|^2

where y is a movie's vector, p is 1 for watched movies and 0 for the others, c is
1 + alpha * watch_count for watched movies and 1 for the others, and n is the number of
watched movies. The movies nobody asked about enter through one small matrix, the sum of
y yT over the catalog, which is worked out once. What is left is a system of ``rank``
equations for each user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.operators.factor_model import ALPHA, REG_PARAM
from recflow.operators.topk import blocked_top_k


def gram_matrix(item_factors: DataFrame) -> np.ndarray:
    """The sum of y yT over all movies; only rank x rank numbers reach the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y = batch.column(0).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
                total = (y.T @ y).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = item_factors.select("features").mapInArrow(partial, "place long, part double")
    cells = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    rank = round(len(cells) ** 0.5)
    return np.array([c["total"] for c in cells]).reshape(rank, rank)


def fold_in_users(matrix: DataFrame, item_factors: DataFrame, *, alpha: float = ALPHA, reg: float = REG_PARAM) -> DataFrame:
    """``id`` and ``features`` (double) of every user of ``matrix`` who watched a movie that has factors.

    Users with the same movies and watch counts get exactly the same vector. A user's
    movies come together in one row, which the catalog bounds.
    """
    gram = gram_matrix(item_factors)
    rank = len(gram)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            watched = batch.column(1)
            ends = np.cumsum(watched.value_lengths().to_numpy())
            counts = watched.flatten().field("watch_count").to_numpy().astype(np.float64)
            y = watched.flatten().field("features").flatten().to_numpy().astype(np.float64).reshape(len(counts), rank)
            systems, sides = np.empty((batch.num_rows, rank, rank)), np.empty((batch.num_rows, rank, 1))
            for i, (a, b) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
                extra = alpha * counts[a:b, None]
                systems[i] = gram + y[a:b].T @ (extra * y[a:b]) + reg * (b - a) * np.eye(rank)
                sides[i, :, 0] = ((1 + extra) * y[a:b]).sum(axis=0)
            vectors = np.linalg.solve(systems, sides)
            features = pa.ListArray.from_arrays(np.arange(0, rank * batch.num_rows + 1, rank, dtype=np.int32), vectors.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), features], ["id", "features"])

    movies = item_factors.select(F.col("id").cast("int").alias("movie_id"), "features")
    watched = matrix.join(movies, "movie_id").groupBy(F.col("user_id").cast("long").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "watch_count", "features"))).alias("watched"))
    return watched.mapInArrow(solve, "id long, features array<double>")


def recommend_new_users(matrix: DataFrame, user_factors: DataFrame, item_factors: DataFrame, k: int = 10) -> DataFrame:
    """``user_id``, ``rank``, ``movie_id`` and ``rating`` (double): the k best movies of each user without factors.

    Users who watched no movie with factors give no rows. Watched movies stay in; equal
    ratings go by the smaller movie id.
    """
    if item_factors.isEmpty():
        return matrix.sparkSession.createDataFrame([], "user_id int, rank int, movie_id int, rating double")
    known = user_factors.select(F.col("id").cast("int").alias("user_id"))
    vectors = fold_in_users(matrix.join(known, "user_id", "left_anti"), item_factors)
    best = blocked_top_k(vectors, "id", "features", item_factors, "id", "features", k, metric="exact dot")
    return best.select(F.col("key_id").cast("int").alias("user_id"), "rank", F.col("match_id").cast("int").alias("movie_id"), F.col("score").alias("rating"))
