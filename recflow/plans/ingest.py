"""Batch ingestion: raw rating, catalog and title files to published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.concurrency import run_concurrently
from recflow.operators.catalog import titles_with_ratings
from recflow.sources import files


def batch_ingest(spark: SparkSession, ratings_path: str, movies_path: str, basics_path: str,
                 title_ratings_path: str, out_root: str, *, encoding: str = "UTF-8") -> DataFrame:
    """Publish ``ratings``, ``movies`` and ``imdb`` under ``out_root``; rows per table.

    Each file is read with its fixed schema and each table replaces any
    earlier version, so a re-run leaves the same tables and counts. Nothing
    is dropped or merged. The three writes are independent jobs and run at
    the same time.
    """
    out = out_root.rstrip("/")
    ratings = files.read_ratings(spark, ratings_path, encoding=encoding)
    movies = files.read_movies(spark, movies_path, encoding=encoding)
    imdb = titles_with_ratings(files.read_title_basics(spark, basics_path, encoding=encoding),
                               files.read_title_ratings(spark, title_ratings_path, encoding=encoding))
    written = {"ratings": ratings, "movies": movies, "imdb": imdb}

    def publisher(name, df):
        return lambda: files.publish(df, f"{out}/{name}")
    run_concurrently(publisher(name, df) for name, df in written.items())
    counts = None
    for name in written:
        c = (spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts
