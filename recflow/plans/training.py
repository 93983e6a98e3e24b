"""Training, evaluation and model persistence jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.concurrency import run_concurrently
from recflow.operators import factor_model as fm
from recflow.operators import interactions as ix
from recflow.operators import scoring
from recflow.operators.ranking import evaluate_ranking as _evaluate_ranking
from recflow.operators.ranking import judge_lists, unseen_lists
from recflow.operators.ratings import rating_matrix
from recflow.operators.recommend import recommend_all_users
from recflow.operators.routing import TOPICS, WATCHES
from recflow.operators.split import split_interactions as _split
from recflow.plans import data
from recflow.sources import tables
from recflow.sources.workspace import fresh_dir, stored

log = logging.getLogger(__name__)

SMALL_DATA_PAIRS = 10

TRAIN_REPORT_SCHEMA = T.StructType([
    T.StructField("pairs", T.LongType(), False),
    T.StructField("clean_pairs", T.LongType(), False),
    T.StructField("train_pairs", T.LongType(), False),
    T.StructField("test_pairs", T.LongType(), False),
    T.StructField("scored_pairs", T.LongType(), False),
    T.StructField("rmse", T.DoubleType(), True),
])


def split_interactions(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """The view matrix with a deterministic 80/20 train/test label."""
    return _split(data.matrix(spark, data_dir), seed=seed, test_share=test_share)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage: clean, train, test and scorable test pairs."""
    split = _split(data.matrix(spark, data_dir))
    uf = data.user_factors(spark, data_dir).select(F.col("id").cast("int").alias("user_id"), F.lit(True).alias("_u"))
    itf = data.item_factors(spark, data_dir).select(F.col("id").cast("int").alias("movie_id"), F.lit(True).alias("_i"))
    marked = split.join(uf, "user_id", "left").join(itf, "movie_id", "left")
    is_test = F.col("split") == "test"
    counts = marked.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(is_test).alias("test"),
        F.count_if(is_test & F.col("_u").isNotNull() & F.col("_i").isNotNull()).alias("scored"),
    )
    return counts.select(F.expr(
        "stack(4, 'clean', clean, 'train', train, 'test', test, 'scored', scored) as (stage, rows)"))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view pair scored with the saved model's factors."""
    scored = scoring.score_pairs(data.matrix(spark, data_dir), data.user_factors(spark, data_dir),
                                 data.item_factors(spark, data_dir))
    return scored.select("user_id", "movie_id", "watch_count", "prediction")


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the saved model's scores against watch counts."""
    return scoring.rmse_report(_split(data.matrix(spark, data_dir)), data.user_factors(spark, data_dir),
                               data.item_factors(spark, data_dir))


def top_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The highest scores among held-out test pairs."""
    test = _split(data.matrix(spark, data_dir)).where(F.col("split") == "test").drop("split")
    scored = scoring.score_pairs(test, data.user_factors(spark, data_dir), data.item_factors(spark, data_dir))
    return scoring.top_predictions(scored, n)


def als_factors(spark: SparkSession, data_dir: str, **als_params) -> DataFrame:
    """User and movie factors of the model fitted on the train pairs.

    ``als_params`` go to the fit: ``user_blocks`` and ``item_blocks`` should rise with the matrix.
    """
    train = _split(data.matrix(spark, data_dir)).where(F.col("split") == "train").drop("split").persist()
    try:
        return fm.factors(fm.fit(train, **als_params))
    finally:
        train.unpersist()


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the given factors as a model folder, load it back and return its factors."""
    path = fresh_dir(spark, "model")
    model = fm.model_from_factors(data.user_factors(spark, data_dir), data.item_factors(spark, data_dir), path)
    return fm.factors(model)


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each event table exists and reads, and its row count, after routing."""
    root = fresh_dir(spark, "events")
    tables.write_event_tables(data.messages(spark, data_dir), root)
    return tables.table_status(spark, root)


def load_with_fallback(spark: SparkSession, data_dir: str, fallback: bool = False) -> DataFrame:
    """The routed view table's text columns, or the fixed sample when allowed."""
    root = fresh_dir(spark, "events")
    paths = tables.write_event_tables(data.messages(spark, data_dir), root, specs=(WATCHES,))
    return tables.load_watches(spark, paths[WATCHES.table], fallback=fallback)


def train(spark: SparkSession, views_path: str, model_path: str, *, fallback: bool = False,
          split_seed: int = 42, test_share: float = 0.2, fmt: str = "parquet", **als_params):
    """The training job over an event table: returns (model, one-row report).

    Checks the event tables beside the view table, counts raw and clean
    pairs (warning under ten pairs), refuses an empty matrix, splits, fits on
    the train pairs, scores the test pairs (pairs with ids unseen in training
    drop out), and saves the model, replacing an earlier one; a failed save
    raises. ``fmt`` is the format of the event tables. ``als_params`` (rank, seed,
    block counts, ...) go to the fit.
    """
    root = views_path.rstrip("/").rsplit("/", 1)[0]
    status = tables.table_status(spark, root, [s.table for s in TOPICS], fmt).collect()
    for r in status:
        log.info("event table %s: %s (%s rows)", r["table"], r["status"], r["rows"])
    views = tables.load_watches(spark, views_path, fallback=fallback, fmt=fmt)
    split = _split(ix.clean_interactions(views), seed=split_seed, test_share=test_share)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pairs, c = run_concurrently([
            lambda: ix.watch_counts(views).count(),
            lambda: split.agg(F.count(F.lit(1)).alias("clean"),
                              F.count_if(F.col("split") == "train").alias("train"),
                              F.count_if(F.col("split") == "test").alias("test")).first(),
        ])
        if pairs < SMALL_DATA_PAIRS:
            log.warning("only %d interaction pairs; the model will be unreliable", pairs)
        if c["clean"] == 0:
            raise ValueError("the interaction matrix is empty; nothing to train on")
        train_df = split.where(F.col("split") == "train").drop("split")
        test_df = split.where(F.col("split") == "test").drop("split")
        model = fm.fit(train_df, pairs=int(c["train"]), **als_params)
        pred = model.transform(test_df)
        err = F.pow(F.col("prediction").cast("double") - F.col("watch_count").cast("double"), 2)
        e = (pred.where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
             .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse")).first())
        fm.save(model, model_path)
    finally:
        split.unpersist()
    report = spark.createDataFrame(
        [(int(pairs), int(c["clean"]), int(c["train"]), int(c["test"]), int(e["n"]),
          None if e["rmse"] is None else float(e["rmse"]))], TRAIN_REPORT_SCHEMA)
    return model, report


def train_model(spark: SparkSession, data_dir: str, model_path: str | None = None, *, fmt: str = "parquet",
                **als_params) -> DataFrame:
    """Route the views, train and evaluate the model, save it; one-row report.

    ``model_path`` names the folder that the request jobs can then serve from; an
    earlier model there is replaced. Without it the model goes to a new work folder.
    ``fmt`` is the format of the event tables written on the way, and ``als_params``,
    such as ``user_blocks`` and ``item_blocks``, go to the fit.
    """
    root = fresh_dir(spark, "events")
    paths = tables.write_event_tables(data.messages(spark, data_dir), root, fmt=fmt)
    _, report = train(spark, paths[WATCHES.table], model_path or fresh_dir(spark, "model"), fmt=fmt, **als_params)
    return report


RATING_REPORT_SCHEMA = ("pairs bigint, train_pairs bigint, test_pairs bigint, scored_pairs bigint, "
                        "baseline_rmse double, rmse double, train_rmse double")


def train_rating_model(spark: SparkSession, data_dir: str, model_path: str | None = None, **als_params) -> DataFrame:
    """Fit the star ratings, save the model, and compare its error with that of always answering the mean.

    One row; errors are in stars. ``scored_pairs`` are the test pairs whose user and movie
    occur in the train pairs, and both held-out errors are over these. ``model_path`` is
    where the model goes, replacing an earlier one; without it, to a new work folder.
    """
    ratings = rating_matrix(data.ratings(spark, data_dir)).select("user_id", "movie_id", "rating")
    split = stored(_split(ratings), "split-ratings")
    train_df = split.where("split = 'train'").drop("split")
    counts = split.agg(F.count("*").alias("pairs"), F.count_if(F.col("split") == "train").alias("train"),
                       F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("mean")).first()
    model = fm.fit(train_df, pairs=counts["train"], implicit=False, rating_col="rating", **als_params)
    fm.save(model, model_path or fresh_dir(spark, "rating-model"))

    scored = model.transform(split)  # pairs with a user or movie that is not in the model drop out
    rmse = lambda answer, side: F.sqrt(F.avg(F.when(F.col("split") == side, F.pow(F.col("rating") - answer, 2))))
    found = scored.agg(F.count_if(F.col("split") == "test").alias("scored"), rmse(F.lit(counts["mean"]), "test").alias("baseline"),
                       rmse(F.col("prediction"), "test").alias("test"), rmse(F.col("prediction"), "train").alias("train")).first()
    row = (counts["pairs"], counts["train"], counts["pairs"] - counts["train"], found["scored"], found["baseline"], found["test"], found["train"])
    return spark.createDataFrame([row], RATING_REPORT_SCHEMA)


def evaluate_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How well the saved model's lists find held-out views, beside the list of the most watched movies."""
    split = stored(_split(data.matrix(spark, data_dir)), "split-views")
    known = data.user_factors(spark, data_dir).withColumn("user_id", F.col("id").cast("int"))
    judged = known.join(split.where("split = 'test'").select("user_id"), "user_id", "left_semi")
    lists = recommend_all_users(judged.select("id", "features"), data.item_factors(spark, data_dir), k)
    return _evaluate_ranking(split, lists, known, k)


TUNING_SCHEMA = "rank int, alpha double, users bigint, ndcg double, baseline_ndcg double, chosen boolean"


def tune_model(spark: SparkSession, data_dir: str, model_path: str | None = None, *, ranks: Sequence[int] = (10, 20),
               alphas: Sequence[float] = (1.0, 10.0), k: int = 10, **als_params) -> DataFrame:
    """Judge each setting by held-out views, then train on all views with the best one and save that model.

    One row per setting. Each is fitted on the train pairs and gives every user who has both
    train and test pairs a list of ``k`` movies new to it; ``ndcg`` tells how well these find the
    test pairs, ``baseline_ndcg`` how well the most watched movies do that are new to the user.
    Equal settings, or no users to judge by, leave the choice to the smaller rank, then alpha.
    The saved model replaces an earlier one at ``model_path``; without it, it goes to a new work folder.
    """
    split = stored(_split(data.matrix(spark, data_dir)).sortWithinPartitions("user_id", "movie_id"), "split-views")
    train_df, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").select("user_id", "movie_id")
    pairs = train_df.count()
    seen = stored(train_df.join(test.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("movie_ids")), "seen")
    judged = test.join(seen.select("user_id"), "user_id", "left_semi")
    relevant = judged.groupBy("user_id").agg(F.count("*").alias("relevant"))

    def judge(user_factors: DataFrame, item_factors: DataFrame):
        hits = judged.join(unseen_lists(seen, user_factors, item_factors, k), ["user_id", "movie_id"])
        return judge_lists(hits.select(F.lit("new").alias("list"), "user_id", "rank"), relevant, ["new"], k).first()

    def judge_setting(rank: int, alpha: float):
        model = fm.fit(train_df, pairs=pairs, rank=rank, alpha=alpha, **als_params)
        return judge(model.userFactors, model.itemFactors)["ndcg"]

    settings = sorted(product(ranks, alphas))
    by_views = ix.movie_views(train_df).select(F.col("movie_id").alias("id"), F.array(F.col("views").cast("double")).alias("features"))
    everybody = seen.select(F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("features"))
    base, *found = run_concurrently([lambda: judge(everybody, by_views), *(lambda s=s: judge_setting(*s) for s in settings)])
    best = max(range(len(settings)), key=lambda i: (found[i] or 0.0, -i))
    rank, alpha = settings[best]
    fm.save(fm.fit(split.drop("split"), rank=rank, alpha=alpha, **als_params), model_path or fresh_dir(spark, "model"))
    rows = [(r, float(a), base["users"], ndcg, base["ndcg"], i == best) for i, ((r, a), ndcg) in enumerate(zip(settings, found))]
    return spark.createDataFrame(rows, TUNING_SCHEMA)
