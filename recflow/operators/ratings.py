"""Typed explicit ratings from the raw rating file.

The rating file holds text: ids with the usual dirt, stars as '1' to '5' or
half stars '0.5' to '4.5' (junk such as 'five', '4,5' or '6' occurs), and
seconds since 1970 (junk such as '2021-05-04' or '-1' occurs). A user may
rate a movie more than once. The matrix keeps one row per clean
(user, movie) pair: its latest valid rating by time (a larger rating wins a
tie, and a rating without a time counts as oldest), with the number of
valid lines seen for the pair. One hash aggregation with a map-side partial
step builds it, so a movie holding a tenth of all lines costs one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.functions.ids import clean_id
from recflow.operators.interactions import top_per_key

_STARS = r"\A[0-5](\.[05])?\z"
_EPOCH = r"\A[0-9]{1,10}\z"


def stars(c: Column | str) -> Column:
    """Star value 0.5 to 5 in half steps, or null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    v = t.try_cast("double")
    return F.when(t.rlike(_STARS) & (v >= 0.5) & (v <= 5.0), v)


def epoch_time(c: Column | str) -> Column:
    """Timestamp of a seconds-since-1970 text, or null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(_EPOCH), F.timestamp_seconds(t.try_cast("long")))


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """user_id int, movie_id int, rating double, rated_at timestamp, ratings bigint."""
    typed = ratings.select(
        clean_id("userId").alias("user_id"),
        clean_id("movieId").alias("movie_id"),
        stars("rating").alias("rating"),
        epoch_time("timestamp").alias("rated_at"),
    ).where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    # One number orders a pair's ratings and holds the winner: seconds above, half stars in the low four bits.
    seconds = F.coalesce(F.unix_seconds("rated_at") + 1, F.lit(0).cast("long"))
    packed = F.max(F.shiftleft(seconds, 4) + (F.col("rating") * 2).cast("long"))
    best, since = F.col("best"), F.shiftright("best", 4)
    return (typed.groupBy("user_id", "movie_id")
            .agg(packed.alias("best"), F.count(F.lit(1)).alias("ratings"))
            .select("user_id", "movie_id", (best.bitwiseAND(F.lit(15)) / 2).alias("rating"),
                    F.when(since > 0, F.timestamp_seconds(since - 1)).alias("rated_at"), "ratings"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """movie_id, genre: each genre of each clean catalog id once, over all its lines."""
    genre = F.explode(F.transform(F.split("genres", r"\|"), F.trim)).alias("genre")
    found = movies.select(clean_id("movieId").alias("movie_id"), genre)
    return found.where(F.col("movie_id").isNotNull() & ~F.col("genre").isin("", "(no genres listed)")).distinct()


def top_rated(matrix: DataFrame, genres: DataFrame, n: int = 10, weight: float = 25.0) -> DataFrame:
    """genre, rank, movie_id, ratings, mean_rating, score: the best-rated movies of each genre.

    A movie's score is its mean rating after ``weight`` more ratings of the overall mean, so
    a handful of high ratings does not win. Ties go to more ratings, then to the smaller id.
    """
    rated = matrix.groupBy("movie_id").agg(F.count("*").alias("ratings"), F.sum("rating").alias("total"))
    overall = matrix.agg(F.avg("rating").alias("overall"))
    score = F.round((F.col("total") + weight * F.col("overall")) / (F.col("ratings") + weight), 6)
    scored = rated.crossJoin(F.broadcast(overall)).select("movie_id", "ratings", (F.col("total") / F.col("ratings")).alias("mean_rating"), score.alias("score"))  # overall is one row
    ranked = top_per_key(scored.join(genres, "movie_id"), "genre", [F.desc("score"), F.desc("ratings"), F.asc("movie_id")], n)
    return ranked.select("genre", "rank", "movie_id", "ratings", "mean_rating", "score")
