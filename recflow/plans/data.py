"""Access to a data folder's tables, and the derived inputs most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recflow.operators.factor_model import load
from recflow.operators.interactions import clean_interactions
from recflow.operators.routing import LIKES, REVIEWS, WATCHES, route
from recflow.sources.files import TSV_NULL, as_read
from recflow.sources.messages import read_messages


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, name))


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt out to so many partitions; None leaves the scan as it comes."""
    return df.repartition(partitions) if partitions else df


def messages(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    return spread(read_messages(spark, table_file(data_dir, "messages")), partitions)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as the '::' reader returns it (empty fields are null)."""
    return as_read(table(spark, data_dir, "movies"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating file as the '::' reader returns it; the largest table, so spread."""
    return as_read(table(spark, data_dir, "ratings"))


def title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title basics as the TSV reader returns them (``\\N`` is null)."""
    return as_read(table(spark, data_dir, "title_basics"), markers=(TSV_NULL,))


def title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_read(table(spark, data_dir, "title_ratings"), markers=(TSV_NULL,))


def user_factors(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """User factors of the model saved at ``model_path``, else of the data folder's."""
    return load(model_path, spark).userFactors if model_path else table(spark, data_dir, "user_factors")


def item_factors(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return load(model_path, spark).itemFactors if model_path else table(spark, data_dir, "item_factors")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "requests")


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the view table routed in batch from the messages."""
    return route(messages(spark, data_dir), WATCHES)


def likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return route(messages(spark, data_dir), LIKES)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return route(messages(spark, data_dir), REVIEWS)


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean interaction matrix built from the views."""
    return clean_interactions(views(spark, data_dir))
