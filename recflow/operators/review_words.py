"""The words that set a movie's reviews apart from those of other movies.

A word counts for a movie by how often its reviews use it, and the less, the more other
movies' reviews have it too (tf-idf). All of it runs in the JVM. Words are counted a task
before they are shuffled, so a movie or a word that is everywhere costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recflow.functions.ids import clean_id
from recflow.operators.interactions import top_per_key
from recflow.sources.workspace import stored

#: A word is a longest run of letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def count_words(reviews: DataFrame) -> DataFrame:
    """movie_id, word, uses: how often all of a movie's reviews use each word, in lower case."""
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower)
    return (reviews.select(clean_id("movie_id").alias("movie_id"), F.explode(words).alias("word"))
            .where(F.col("movie_id").isNotNull()).groupBy("movie_id", "word").agg(F.count("*").alias("uses")))


def review_words(reviews: DataFrame, n: int = 20) -> DataFrame:
    """movie_id, rank, word, uses, weight: the ``n`` words of greatest weight for each movie.

    Ties go to more uses, then to the word that is first in code point order.
    """
    counts = stored(count_words(reviews), "review-words")
    movies = counts.agg(F.count_distinct("movie_id")).first()[0]
    holding = F.count("*").over(Window.partitionBy("word"))
    weighed = counts.withColumn("weight", F.round(F.col("uses") * F.log(F.lit(float(movies)) / holding), 6))
    ranked = top_per_key(weighed, "movie_id", [F.desc("weight"), F.desc("uses"), F.asc("word")], n)
    return ranked.select("movie_id", "rank", "word", "uses", "weight")
