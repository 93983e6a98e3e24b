"""Catalog and viewing reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.operators import catalog as cat
from recflow.operators import interactions as ix
from recflow.operators.quality import event_quality as _event_quality
from recflow.operators.ratings import movie_genres, top_rated
from recflow.operators.review_words import review_words as _review_words
from recflow.operators.routing import WATCHES
from recflow.plans import data
from recflow.sources import tables
from recflow.sources.messages import decode_envelope as _decode
from recflow.sources.workspace import fresh_dir


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-to-title lookup: one title per clean catalog id."""
    return cat.title_lookup(data.movies(spark, data_dir))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column list, missing titles and duplicate ids of the catalog."""
    return cat.catalog_audit(data.movies(spark, data_dir))


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog id texts that event producers may pick from."""
    return cat.catalog_ids(data.movies(spark, data_dir))


def catalog_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten catalog rows in clean-id order."""
    return cat.catalog_preview(data.movies(spark, data_dir), n)


def catalog_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Ten random id and title pairs for a spot check (seeded)."""
    return cat.catalog_sample(data.movies(spark, data_dir), n, seed)


def titles_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title basics row with its average rating."""
    return cat.titles_with_ratings(data.title_basics(spark, data_dir), data.title_ratings(spark, data_dir))


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages reduced to topic, decoded value text and broker time."""
    return _decode(data.messages(spark, data_dir))


def event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: messages, routed flag, unreadable values, bad ids and times."""
    return _event_quality(data.messages(spark, data_dir))


def watch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per raw user and movie id text, before cleaning."""
    return ix.watch_counts(data.views(spark, data_dir))


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The implicit-feedback matrix: views per clean user and movie id."""
    return data.matrix(spark, data_dir)


def interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, distinct users and movies, clean pairs and the small-data flag."""
    return ix.interaction_summary(data.views(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The users with the most views."""
    return ix.active_users(data.matrix(spark, data_dir), n)


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of the view matrix, ascending."""
    return ix.list_users(data.matrix(spark, data_dir))


def user_history(spark: SparkSession, data_dir: str, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Each user's earliest views."""
    return ix.user_history(data.views(spark, data_dir), n, users)


def user_preferences(spark: SparkSession, data_dir: str, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """Each user's most-watched movies."""
    return ix.user_preferences(data.matrix(spark, data_dir), n, users)


def top_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most watched movies, with titles."""
    views = ix.movie_views(data.matrix(spark, data_dir))
    top = ix.ranked_top(views, [F.desc("views"), F.asc("movie_id")], n)
    titled = cat.attach_titles(top, cat.title_lookup(data.movies(spark, data_dir)))
    return titled.select("rank", "movie_id", "title", "views")


def trending_items(spark: SparkSession, data_dir: str, period: str = "1 day", n: int = 10) -> DataFrame:
    """The most viewed movies in each period of event time."""
    return ix.trending_items(data.views(spark, data_dir), period=period, n=n)


def engagement_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, likes and reviews per movie side by side, with titles."""
    counts = ix.engagement_from_messages(data.messages(spark, data_dir))
    titled = cat.attach_titles(counts, cat.title_lookup(data.movies(spark, data_dir)))
    return titled.select("movie_id", "title", "views", "likes", "reviews")


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed explicit ratings: the latest valid rating per clean (user, movie) pair."""
    from recflow.operators.ratings import rating_matrix as _rating_matrix
    return _rating_matrix(data.ratings(spark, data_dir))


def link_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog movie with its entry in the title files, found by name and year, its rating and votes."""
    return cat.link_titles(data.movies(spark, data_dir), data.title_basics(spark, data_dir), data.title_ratings(spark, data_dir))


def review_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The words that set each movie's reviews apart."""
    return _review_words(data.reviews(spark, data_dir), n)


def trending_bounded(spark: SparkSession, data_dir: str, since="2024-01-01T00:00:00Z", until="2024-04-01T00:00:00Z", n: int = 10) -> DataFrame:
    """The most viewed movies of each day from ``since`` to before ``until``.

    All views are written to a table with a folder for each UTC day of event time, of
    which only the days asked for are read.
    """
    paths = tables.write_event_tables(data.messages(spark, data_dir), fresh_dir(spark, "events"), specs=(WATCHES,), partition_by_date=True)
    return ix.trending_items(tables.read_table(spark, paths[WATCHES.table]), n=n, since=since, until=until)


def top_rated_by_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The best-rated movies of each genre, with titles."""
    movies = data.movies(spark, data_dir)
    top = top_rated(rating_matrix(spark, data_dir), movie_genres(movies), n)
    return cat.attach_titles(top, cat.title_lookup(movies)).select("genre", "rank", "movie_id", "title", "ratings", "mean_rating", "score")
