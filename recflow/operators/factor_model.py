"""The implicit-feedback factor model: fit, persist, load, and its factor tables.

Training uses MLlib's ALS with implicit preferences (Hu, Koren and Volinsky,
ICDM 2008): preference 1 for every observed pair, confidence
1 + alpha * watch_count, rank 10, 10 iterations, regularisation 0.1,
alpha 1.0. The seed and block counts are pinned so the same input gives the
same factors.
Raise the block counts for a large matrix. With ``implicit=False`` the same settings fit
the ratings themselves.

A model folder is MLlib's layout: ``metadata/`` (one JSON line),
``userFactors/`` and ``itemFactors/`` (Parquet ``id int, features
array<float>``). ``model_from_factors`` writes that layout from factor
tables, so a model trained elsewhere can be served here.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.sources.workspace import checkpoint_root, path_exists

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
ALPHA = 1.0
SEED = 42
# Blocks of each side: factors depend on them, so they do not follow the data or the cluster.
BLOCKS = 4

FACTORS_SCHEMA = T.StructType([
    T.StructField("side", T.StringType(), False),
    T.StructField("id", T.IntegerType(), False),
    T.StructField("features", T.ArrayType(T.FloatType()), True),
])


def als_estimator(*, rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
                  alpha: float = ALPHA, seed: int = SEED, implicit: bool = True, user_blocks: int = BLOCKS,
                  item_blocks: int = BLOCKS, user_col: str = "user_id", item_col: str = "movie_id",
                  rating_col: str = "watch_count") -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha, implicitPrefs=implicit,
               userCol=user_col, itemCol=item_col, ratingCol=rating_col, coldStartStrategy="drop",
               seed=seed, numUserBlocks=user_blocks, numItemBlocks=item_blocks, nonnegative=False)


def fit(train: DataFrame, *, pairs: int | None = None, **params) -> ALSModel:
    """Fit on train pairs; an empty matrix is an error, not an empty model.

    ``pairs`` is the train pair count when the caller already has it. The
    session's checkpoint folder is made available so that long fits cut
    their lineage there every ten iterations.
    """
    if pairs is None:
        pairs = train.count()
    if pairs == 0:
        raise ValueError("cannot fit a factor model on an empty interaction matrix")
    checkpoint_root(train.sparkSession)
    return als_estimator(**params).fit(train)


def factors(model: ALSModel) -> DataFrame:
    """side ('user' or 'item'), id, features: both factor tables of a model."""
    u = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int"), "features")
    i = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int"), "features")
    return u.unionByName(i)


def save(model: ALSModel, path: str) -> None:
    """Save, replacing any earlier model at the path; failures raise.

    A model loaded from ``path`` reads its factors from there lazily, so it
    must be saved somewhere else, never back over its own folder.
    """
    model.write().overwrite().save(path)


def load(path: str, spark: SparkSession | None = None) -> ALSModel:
    """Load a model folder; a missing path is an error, not an empty model."""
    if spark is not None and not path_exists(spark, path):
        raise FileNotFoundError(f"no factor model at {path}")
    return ALSModel.load(path)


def _metadata(spark: SparkSession, rank: int) -> str:
    return json.dumps({
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"ALS_{uuid.uuid4().hex[:12]}",
        "paramMap": {"userCol": "user_id", "itemCol": "movie_id", "coldStartStrategy": "drop",
                     "blockSize": 4096},
        "defaultParamMap": {"userCol": "user", "itemCol": "item", "predictionCol": "prediction",
                            "coldStartStrategy": "nan", "blockSize": 4096},
        "rank": rank,
    }, separators=(",", ":"))


def save_factors(user_factors: DataFrame, item_factors: DataFrame, path: str, *, rank: int = RANK) -> None:
    """Write factor tables as a model folder, replacing an earlier one at the path."""
    spark = user_factors.sparkSession
    meta = spark.createDataFrame([(_metadata(spark, rank),)], "value string")
    meta.coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    for name, df in (("userFactors", user_factors), ("itemFactors", item_factors)):
        (df.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features"))
         .write.mode("overwrite").parquet(f"{path}/{name}"))


def model_from_factors(user_factors: DataFrame, item_factors: DataFrame, path: str,
                       *, rank: int = RANK) -> ALSModel:
    save_factors(user_factors, item_factors, path, rank=rank)
    return load(path, user_factors.sparkSession)
