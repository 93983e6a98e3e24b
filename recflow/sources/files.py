"""Readers for the raw catalog, rating and IMDb-style title files.

Every reader declares its schema; nothing is inferred and nothing is cast.
Fields keep their text exactly as written (spaces, leading zeros, junk), and
quote characters have no meaning. An empty field, or one missing because the
line is short, is null. Typing happens later with ``functions.ids``.

The ``::`` files have no header and are named by position. The TSV files name
their columns in a header line and mark missing values with ``\\N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of the headerless '::' rating file.
RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")
# Field order of the headerless '::' catalog file.
MOVIE_COLUMNS = ("movieId", "title", "genres")
# Header of the tab-separated title basics file.
TITLE_BASICS_COLUMNS = (
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
)
# Header of the tab-separated title ratings file.
TITLE_RATINGS_COLUMNS = ("tconst", "averageRating", "numVotes")

# Marker for a missing value in the TSV files.
TSV_NULL = "\\N"
_NO_QUOTE = "\u0000"


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_delimited(spark: SparkSession, path: str, columns, *, sep: str,
                   header: bool = False, encoding: str = "UTF-8",
                   null_value: str | None = None) -> DataFrame:
    """Read a delimited text file into string columns with a fixed schema.

    Quoting and escaping are off, leading and trailing spaces are kept, and
    malformed lines are kept (short lines are null-padded, extra fields are
    dropped).
    """
    reader = (spark.read.schema(string_schema(columns))
              .option("sep", sep)
              .option("header", header)
              .option("quote", _NO_QUOTE)
              .option("escape", _NO_QUOTE)
              .option("encoding", encoding)
              .option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("enforceSchema", True))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_ratings(spark: SparkSession, path: str, *, encoding: str = "UTF-8") -> DataFrame:
    """The '::' rating file: userId, movieId, rating, timestamp as text."""
    return read_delimited(spark, path, RATING_COLUMNS, sep="::", encoding=encoding)


def read_movies(spark: SparkSession, path: str, *, encoding: str = "UTF-8") -> DataFrame:
    """The '::' catalog file: movieId, title, genres as text.

    ``encoding`` names the file's character set (for example 'ISO-8859-1');
    read with the right one, no character is replaced.
    """
    return read_delimited(spark, path, MOVIE_COLUMNS, sep="::", encoding=encoding)


def read_title_basics(spark: SparkSession, path: str, *, encoding: str = "UTF-8") -> DataFrame:
    """The title basics TSV; ``\\N`` becomes null and quotes are literal."""
    return read_delimited(spark, path, TITLE_BASICS_COLUMNS, sep="\t", header=True,
                          encoding=encoding, null_value=TSV_NULL)


def read_title_ratings(spark: SparkSession, path: str, *, encoding: str = "UTF-8") -> DataFrame:
    """The title ratings TSV; values stay text such as '7.3'."""
    return read_delimited(spark, path, TITLE_RATINGS_COLUMNS, sep="\t", header=True,
                          encoding=encoding, null_value=TSV_NULL)


def publish(df: DataFrame, path: str, *, fmt: str = "parquet") -> None:
    """Write a table, replacing any earlier version at the path."""
    df.write.mode("overwrite").format(fmt).save(path)


def as_read(df: DataFrame, markers=("",)) -> DataFrame:
    """A table holding a file's field text, typed as the file reader types it.

    Every marker text (the empty field; ``\\N`` for the TSV files) becomes
    null, exactly as the delimited readers above return it.
    """
    def clean(c):
        col = F.col(c)
        cond = None
        for m in markers:
            hit = col == F.lit(m)
            cond = hit if cond is None else (cond | hit)
        return F.when(cond, F.lit(None).cast("string")).otherwise(col).alias(c)
    return df.select(*[clean(c) for c in df.columns])
