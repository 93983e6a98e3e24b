"""Catalog operators: title lookup, audits, previews, samples and the IMDb join.

The catalog is ``movieId, title, genres`` as read from the file, all text.
Ids are typed only where an operator needs them, with ``functions.ids``. Nothing links
the catalog's ids to those of the title files, so titles are linked by name and year.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recflow.functions.formatting import title_or_label, title_or_unknown
from recflow.functions.ids import clean_id


def title_lookup(movies: DataFrame, *, id_col: str = "movieId", title_col: str = "title") -> DataFrame:
    """movie_id int, title: one row per clean catalog id.

    Rows without a clean id are dropped (they never empty the lookup). Ids
    that clean to one value fall together; the title kept is the greatest
    non-null one by code point, exactly as written, or null if all are null.
    """
    return (movies
            .select(clean_id(id_col).alias("movie_id"), F.col(title_col).alias("title"))
            .where(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.max("title").alias("title")))


def attach_titles(results: DataFrame, lookup: DataFrame, *, id_col: str = "movie_id",
                  fallback: str = "label") -> DataFrame:
    """Add ``title`` from the lookup; a miss gets 'Movie <id>' or the unknown-title text.

    The lookup has one row per id, so no result row is repeated. It is as
    large as the catalog at most, which the join planner broadcasts when its
    measured size allows.
    """
    joined = results.join(lookup.select(F.col("movie_id").alias(id_col), F.col("title").alias("_title")),
                          on=id_col, how="left")
    title = (title_or_unknown("_title") if fallback == "unknown"
             else title_or_label("_title", F.col(id_col)))
    return joined.withColumn("title", title).drop("_title")


def catalog_audit(movies: DataFrame) -> DataFrame:
    """One row: records, column_list, missing_titles, duplicate_ids.

    Missing titles are nulls only. Duplicate ids are rows beyond the first
    per exact id text, so records - duplicate_ids is the distinct id count.
    """
    cols = ",".join(movies.columns)
    return movies.agg(
        F.count(F.lit(1)).alias("records"),
        F.lit(cols).alias("column_list"),
        F.count_if(F.col("title").isNull()).alias("missing_titles"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col("movieId")))).alias("duplicate_ids"),
    )


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Distinct non-null id texts, compared exactly (no trimming or casting)."""
    return (movies.select(F.col("movieId").alias("movie_id"))
            .where(F.col("movie_id").isNotNull())
            .distinct())


def catalog_preview(movies: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` catalog rows by clean id, then title, genres, id text.

    A global top-n: each partition keeps its best n rows before one small
    final merge.
    """
    order = [clean_id("movieId").asc_nulls_last(), F.col("title").asc_nulls_last(),
             F.col("genres").asc_nulls_last(), F.col("movieId").asc_nulls_last()]
    top = movies.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movieId", "title", "genres")


def catalog_sample(movies: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` rows drawn without replacement from rows with an id and a title.

    Every candidate row gets a key that is a seeded hash of its content and,
    among copies, its number; the ``n`` smallest keys win, so each row is
    equally likely, copies too. The key does not depend on partitioning or
    retries, so a fixed seed repeats the draw on the same input on any cluster.
    """
    candidates = movies.where(F.col("movieId").isNotNull() & F.col("title").isNotNull())
    copies = candidates.groupBy("movieId", "title", "genres").agg(F.count(F.lit(1)).alias("copies"))
    rows = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    key = F.xxhash64(F.lit(seed), "movieId", "title", "genres", "copy")
    return rows.orderBy(key, "movieId", "title", "genres", "copy").limit(n).select("movieId", "title")


def titles_with_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every title with its average rating (null when unrated), five columns.

    A left join on exact tconst text; ratings rows without a title drop out.
    """
    return (basics.select("tconst", "primaryTitle", "startYear", "genres")
            .join(ratings.select("tconst", "averageRating"), on="tconst", how="left")
            .select("tconst", "primaryTitle", "startYear", "genres", "averageRating"))


def title_name(text: Column) -> Column:
    """A title's name for comparing: single blanks, A to Z made small, a moved article back in front.

    'Harbor,  The' and 'The harbor' are both 'the harbor'.
    """
    small = F.translate(F.regexp_replace(F.trim(text), " +", " "), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(small, r"(?s)\A(.*), (the|an|a)\z", "$2 $1")


def link_titles(movies: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id, title, tconst, averageRating, votes: each catalog movie and its entry in the title files.

    A catalog title ends in its year, '(1997)'. Of the title entries with that name and
    year, the one with most votes wins, then the smallest ``tconst``; entries without a vote
    count come last. Movies without a year or an entry keep their row. A name that very many
    entries share is added up before it is shuffled.
    """
    lookup = title_lookup(movies)
    year = F.regexp_extract(F.trim("title"), r"\(([0-9]{4})\)\z", 1)
    dated = lookup.select("movie_id", F.trim("title").alias("full"), year.alias("year")).where("year != ''")
    dated = dated.select("movie_id", "year", title_name(F.expr("left(full, char_length(full) - 6)")).alias("name"))
    votes = F.when(F.col("numVotes").rlike(r"\A[0-9]{1,18}\z"), F.col("numVotes").try_cast("long"))
    found = (dated.join(basics.select("tconst", title_name(F.col("primaryTitle")).alias("name"), F.col("startYear").alias("year")), ["name", "year"])
             .join(ratings.select("tconst", "averageRating", votes.alias("votes")), "tconst", "left"))
    order = F.struct(F.coalesce(-F.col("votes"), F.lit(1).cast("long")), "tconst")
    best = found.groupBy("movie_id").agg(F.min_by(F.struct("tconst", "averageRating", "votes"), order).alias("best"))
    return lookup.join(best, "movie_id", "left").select("movie_id", "title", "best.tconst", "best.averageRating", "best.votes")
