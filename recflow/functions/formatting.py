"""Presentation helpers: rounding, fallback labels and one-line digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label shown for a recommended movie whose title is unknown.
UNKNOWN_TITLE = "❓ Unknown Title"
# Prefix of the label for other untitled movies: 'Movie <id>'.
MOVIE_LABEL_PREFIX = "Movie "


def round2(c: Column | str) -> Column:
    """Round a score half away from zero to two decimals, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("double"), 2)


def movie_label(movie_id: Column | str) -> Column:
    """'Movie <id>' for a movie without a title."""
    movie_id = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return F.concat(F.lit(MOVIE_LABEL_PREFIX), movie_id.cast("string"))


def title_or_label(title: Column | str, movie_id: Column | str) -> Column:
    title = F.col(title) if isinstance(title, str) else title
    return F.coalesce(title, movie_label(movie_id))


def title_or_unknown(title: Column | str) -> Column:
    title = F.col(title) if isinstance(title, str) else title
    return F.coalesce(title, F.lit(UNKNOWN_TITLE))


def digest_entry(movie_id: Column | str, score: Column | str) -> Column:
    """'Movie <id> (<score>)' with the score rounded to exactly two decimals."""
    movie_id = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return F.format_string("Movie %d (%.2f)", movie_id, round2(score))
