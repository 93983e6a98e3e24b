"""Deterministic train/test split of the interaction matrix.

A pair's side depends only on the seed and its two ids: the first 8 hex
digits of md5('<seed>:<user_id>:<movie_id>'), read as an unsigned number,
modulo 100, is the pair's bucket; buckets at or above 100 * (1 - test share)
are test. Unlike ``randomSplit``, the result does not change with order,
partitioning or the other rows, and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_bucket(user: Column | str = "user_id", item: Column | str = "movie_id", seed: int = 42) -> Column:
    user = F.col(user) if isinstance(user, str) else user
    item = F.col(item) if isinstance(item, str) else item
    text = F.concat_ws(":", F.lit(str(seed)), user.cast("string"), item.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(100)).cast("int")


def split_interactions(matrix: DataFrame, *, seed: int = 42, test_share: float = 0.2,
                       method: str = "hash") -> DataFrame:
    """The matrix with ``split``: 'train' or 'test'.

    ``method="random"`` uses Spark's seeded ``randomSplit`` instead, whose
    result depends on the input's partitioning.
    """
    if method == "random":
        train, test = matrix.randomSplit([1.0 - test_share, test_share], seed=seed)
        return (train.withColumn("split", F.lit("train"))
                .unionByName(test.withColumn("split", F.lit("test"))))
    if method != "hash":
        raise ValueError("method must be 'hash' or 'random'")
    cut = int(round(100 * (1.0 - test_share)))
    side = F.when(split_bucket("user_id", "movie_id", seed) >= F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    return matrix.withColumn("split", side)


def train_pairs(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").drop("split")


def test_pairs(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").drop("split")
