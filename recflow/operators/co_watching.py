"""Movies that the same users watched: suggestions for visitors without a history.

Two movies are similar if most users who watched one of them watched both. That takes
a count for every pair of movies, and a user who watched thousands of movies adds to
millions of pairs. Such pairs never become rows: movies are dealt into blocks, and a task
gets the whole lists of the users who watched a movie of its block. So it can count all
partners of these movies and keep the best. A list goes to no more blocks than it has movies.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

# Ship the counting by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Movies in a block, their views, and pairs that a task lists at once; each at most about.
BLOCK_MOVIES, TASK_VIEWS, PAIRS_LISTED = 1 << 16, 1_000_000, 4_000_000
#: Spreads ids over blocks, whatever their pattern.
_MIX = 2_654_435_761


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, so many as ``sizes`` says, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _partners(k: int, blocks: int, listed: int):
    """The k most similar movies of each movie of a block."""

    def run(lists: pa.Table) -> pa.Table:
        lists = lists.combine_chunks()
        movies, watched = (lists.column(c).combine_chunks() for c in ("movies", "viewers"))
        sizes = movies.value_lengths().to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        ids, at, code = np.unique(movies.flatten().to_numpy(), return_index=True, return_inverse=True)
        viewers = watched.flatten().to_numpy()[at]

        # The block's views by movie, each with its user's list.
        mine = ((ids.astype(np.int64) * _MIX >> 15) % blocks == lists.column("block")[0].as_py())[code]
        views = np.flatnonzero(mine)
        views = views[np.argsort(code[views], kind="stable")]
        user = np.searchsorted(starts, views, "right") - 1
        asked, begin = np.unique(code[views], return_index=True)
        pairs = np.concatenate([[0], np.cumsum(sizes[user])])
        ends = np.append(begin[1:], len(views))
        out, next_ = [], 0
        while next_ < len(asked):
            first = next_
            next_ = max(first + 1, int(np.searchsorted(pairs[ends], pairs[begin[first]] + listed, "right")))
            a, b = begin[first], ends[next_ - 1]
            if next_ == first + 1:  # it may have more pairs than can be listed at once
                counts = np.zeros(len(ids), np.int64)
                while a < b:
                    part = max(a + 1, min(b, int(np.searchsorted(pairs, pairs[a] + listed, "right")) - 1))
                    counts += np.bincount(code[_ranges(starts[user[a:part]], sizes[user[a:part]])], minlength=len(ids))
                    a = part
                other = np.flatnonzero(counts)
                one, users = np.full(len(other), asked[first]), counts[other]
            else:
                others = code[_ranges(starts[user[a:b]], sizes[user[a:b]])]
                both, users = np.unique(np.repeat(code[views[a:b]], sizes[user[a:b]]) * len(ids) + others, return_counts=True)
                one, other = np.divmod(both, len(ids))
            there = one != other
            one, other, users = one[there], other[there], users[there]
            similarity = users / (viewers[one] + viewers[other] - users)
            order = np.lexsort((other, -similarity, one))
            rank = np.arange(len(order)) - np.searchsorted(one, one) + 1
            order, rank = order[rank <= k], rank[rank <= k]
            out.append([ids[one[order]], rank.astype(np.int32), ids[other[order]], users[order], similarity[order]])
        return pa.table([np.concatenate(c) for c in zip(*out)], ["movie_id", "rank", "other_movie_id", "users", "similarity"])

    return run


def watched_together(pairs: DataFrame, k: int = 10, *, block_movies: int = BLOCK_MOVIES, task_views: int = TASK_VIEWS) -> DataFrame:
    """``movie_id``, ``rank``, ``other_movie_id``, ``users``, ``similarity``: the k most similar movies of each movie.

    ``pairs`` has each ``user_id`` and ``movie_id`` once. ``users`` watched both; ``similarity``
    is their share of all who watched either. Equal similarities go by the smaller other
    movie. A movie that shares no viewer gives no rows.
    """
    viewers = pairs.groupBy("movie_id").agg(F.count("*").alias("viewers"))
    size = viewers.agg(F.count("*").alias("movies"), F.sum("viewers").alias("views")).first()
    least = 2 * pairs.sparkSession.sparkContext.defaultParallelism
    blocks = max(least, math.ceil(size["movies"] / block_movies), math.ceil((size["views"] or 0) / task_views))
    block = F.pmod(F.shiftright(F.col("movie_id").cast("long") * _MIX, 15), F.lit(blocks)).cast("int")
    lists = pairs.join(viewers, "movie_id").groupBy("user_id").agg(
        F.collect_list(F.struct("movie_id", "viewers")).alias("watched"), F.collect_set(block).alias("blocks"))
    dealt = lists.where(F.size("watched") > 1).select(F.explode("blocks").alias("block"), F.col("watched.movie_id").alias("movies"), F.col("watched.viewers").alias("viewers"))
    return (dealt.repartition(blocks, "block").groupBy("block")  # small in bytes, not in work: keep Spark from joining them
            .applyInArrow(_partners(k, blocks, PAIRS_LISTED), "movie_id int, rank int, other_movie_id int, users long, similarity double"))
