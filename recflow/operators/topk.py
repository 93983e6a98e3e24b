"""Exact top-k scoring of factor vectors, in blocks.

Answering "the k best movies for each user" (or users for each movie, or
most similar users) means scoring every pair, but the pairs never need to
exist as rows. One side (the *side* table) is broadcast in chunks of
checked size; the other side streams through ``mapInPandas``. Each Arrow
batch is multiplied against the broadcast chunk with numpy in sub-blocks of
bounded memory, and only the best k per key leave the task.

Two groupings:

- ``by="stream"``: each streamed row gets its k best side rows. A row is
  complete within its task, so with one chunk no result is shuffled.
- ``by="side"``: each side row gets its k best streamed rows. Every task
  emits at most k candidates per side row; one shuffle then merges them
  with a row-number limit that Spark cuts per task before the exchange.

A score is at most the product of both vectors' lengths. So the longest vectors
are scored first, and a key is done once no later one can enter its k best.

Ordering is exact and deterministic: score descending (float32 for dot
products, double for cosine), then the other id ascending. A score tie at
the k-th place is resolved by id, never by chance.

The broadcast side is counted first. Up to ``max_side_rows`` rows go as
one chunk; above that the side is split by a hash of its id into chunks
whose counts are checked before each is broadcast, and the per-chunk
results are merged by the same exact order.
"""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from recflow.operators.interactions import top_per_key

# The scoring kernels run in Python workers; ship them by value so executors
# need only numpy, pandas and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Score matrix cells computed at once per task (bounds task memory).
BLOCK_CELLS = 4_000_000
# Of the broadcast side and of the streamed one, so many rows are scored at once, the longest vectors first.
MATCHES_TOGETHER, KEYS_TOGETHER = 4_096, 256
# Largest broadcast chunk, in rows of the side table.
MAX_SIDE_ROWS = 250_000


def _top_k_general(scores: np.ndarray, ids: np.ndarray, k: int):
    """Per row of ``scores`` (n x w), the k best by score desc then id asc.

    ``ids`` has the same shape. Returns (row, col, rank) arrays for the kept
    cells, sorted by row then rank. Cells with score -inf are never kept.
    """
    n, w = scores.shape
    if n == 0 or w == 0 or k <= 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, e
    kk = min(k, w)
    if kk < w:
        thr = np.partition(scores, w - kk, axis=1)[:, w - kk]
        r, c = np.nonzero(scores >= thr[:, None])
    else:
        r, c = np.nonzero(np.ones((n, w), dtype=bool))
    s = scores[r, c]
    live = s != -np.inf
    r, c, s = r[live], c[live], s[live]
    order = np.lexsort((ids[r, c], -s, r))
    r, c = r[order], c[order]
    starts = np.searchsorted(r, np.arange(n))
    pos = np.arange(len(r)) - starts[r]
    keep = pos < kk
    return r[keep], c[keep], pos[keep] + 1


def _matrix(values, dim: int | None = None) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, dim or 0), dtype=np.float64)
    return np.vstack([np.asarray(v, dtype=np.float64) for v in values])


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1)
    norms[norms == 0] = 1.0
    return m / norms[:, None]


def _score_block(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    if metric == "exact dot":  # added up in one order, so equal vectors score the same wherever they stand
        s = np.zeros((len(a), len(b)))
        for x, y in zip(a.T, b.T):
            s += x[:, None] * y
        return s
    s = a @ b.T
    return s.astype(np.float32) if metric == "dot" else s


def _skip_listed(scores: np.ndarray, side_ids: np.ndarray, lists) -> None:
    """Take the side rows that each streamed row lists out of its scores."""
    order = np.argsort(side_ids)
    listed = [np.asarray(ids, dtype=np.int64) for ids in lists]
    row, ids = np.repeat(np.arange(len(listed)), [len(ids) for ids in listed]), np.concatenate(listed)
    at = order[np.minimum(np.searchsorted(side_ids, ids, sorter=order), len(order) - 1)]
    held = side_ids[at] == ids
    scores[row[held], at[held]] = -np.inf


class _Best:
    """The k best scores of each row so far, and the ids that they belong to."""

    def __init__(self, rows: int, k: int, metric: str) -> None:
        self.k = k
        self.scores = np.full((rows, 0), -np.inf, np.float32 if metric == "dot" else np.float64)
        self.ids = np.zeros((rows, 0), np.int64)

    def reachable(self, most: np.ndarray) -> np.ndarray:
        """Rows that a score of at most ``most`` may still enter."""
        return np.flatnonzero(~(most < self.scores[:, -1])) if self.scores.shape[1] == self.k else np.arange(len(most))

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Let the ``scores`` of some ``rows`` with the matches ``ids`` enter."""
        if self.k and self.scores.shape[1] == self.k and (self.scores[rows, -1] != -np.inf).all():
            self._enter(rows, scores, ids)
            return
        more = min(self.k - self.scores.shape[1], scores.shape[1])
        if more > 0:
            self.scores = np.pad(self.scores, ((0, 0), (0, more)), constant_values=-np.inf)
            self.ids = np.pad(self.ids, ((0, 0), (0, more)))
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        r, c, rank = _top_k_general(scores, ids, self.k)
        self.scores[rows] = -np.inf
        self.scores[rows[r], rank - 1], self.ids[rows[r], rank - 1] = scores[r, c], ids[r, c]

    def _enter(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``add`` for full lists: few scores enter them, so only those are put in order."""
        least, last = self.scores[rows, -1], self.ids[rows, -1]
        r, c = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
        score, match = scores[r, c], ids[c]
        better = (score > least[r]) | (match < last[r])
        r, score, match = r[better], score[better], match[better]
        changed = np.unique(r)
        if not len(changed):
            return
        r = np.concatenate([np.repeat(changed, self.k), r])
        score = np.concatenate([self.scores[rows[changed]].ravel(), score])
        match = np.concatenate([self.ids[rows[changed]].ravel(), match])
        order = np.lexsort((match, -score, r))
        order = order[np.searchsorted(r[order], changed)[:, None] + np.arange(self.k)]
        self.scores[rows[changed]], self.ids[rows[changed]] = score[order], match[order]

    def listed(self, key_ids: np.ndarray) -> pd.DataFrame:
        r, at = np.nonzero(self.scores != -np.inf)
        return pd.DataFrame({"key_id": key_ids[r], "rank": (at + 1).astype(np.int32), "match_id": self.ids[r, at], "score": self.scores[r, at]})


def _longest_first(ids: np.ndarray, vectors: np.ndarray, metric: str) -> tuple[np.ndarray, ...]:
    """The order by length, and ids, vectors and lengths in it; lengths a little up, for rounding."""
    vectors = _unit_rows(vectors) if metric == "cosine" else vectors
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return order, ids[order], vectors[order], lengths[order] * (1 + 1e-6) + 1e-30


def _by_stream_kernel(side_b, k: int, metric: str, exclude_same_id: bool, sid: str, svec: str, skip: str | None = None):
    def run(batches):
        side_ids, side_mat = side_b.value
        m = len(side_ids)
        if m:
            _, side_ids, side_mat, side_lengths = _longest_first(side_ids, side_mat, metric)
        rows = max(1, BLOCK_CELLS // MATCHES_TOGETHER)
        for pdf in batches:
            if len(pdf) == 0 or m == 0 or k <= 0:
                continue
            order, q_ids, q_mat, q_lengths = _longest_first(pdf[sid].to_numpy(dtype=np.int64), _matrix(pdf[svec].tolist(), side_mat.shape[1]), metric)
            for lo in range(0, len(q_ids), rows):
                hi = min(lo + rows, len(q_ids))
                best = _Best(hi - lo, k, metric)
                for first in range(0, m, MATCHES_TOGETHER):
                    part = slice(first, first + MATCHES_TOGETHER)
                    asked = best.reachable(q_lengths[lo:hi] * side_lengths[first])
                    if not len(asked):
                        break
                    scores = _score_block(q_mat[lo + asked], side_mat[part], metric)
                    if exclude_same_id:
                        scores[q_ids[lo + asked, None] == side_ids[part]] = -np.inf
                    if skip:
                        _skip_listed(scores, side_ids[part], pdf[skip].iloc[order[lo + asked]])
                    best.add(asked, scores, side_ids[part])
                yield best.listed(q_ids[lo:hi])
    return run


def _by_side_kernel(side_b, k: int, metric: str, exclude_same_id: bool, sid: str, svec: str):
    def run(batches):
        side_ids, side_mat = side_b.value
        m = len(side_ids)
        if m == 0 or k <= 0:
            return
        _, side_ids, side_mat, side_lengths = _longest_first(side_ids, side_mat, metric)
        best, rows = _Best(m, k, metric), max(1, BLOCK_CELLS // KEYS_TOGETHER)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            _, q_ids, q_mat, q_lengths = _longest_first(pdf[sid].to_numpy(dtype=np.int64), _matrix(pdf[svec].tolist(), side_mat.shape[1]), metric)
            for lo in range(0, len(q_ids), KEYS_TOGETHER):
                part = slice(lo, lo + KEYS_TOGETHER)
                asked = best.reachable(side_lengths * q_lengths[lo])
                for those in np.split(asked, range(rows, len(asked), rows)) if len(asked) else []:
                    scores = _score_block(side_mat[those], q_mat[part], metric)
                    if exclude_same_id:
                        scores[side_ids[those, None] == q_ids[part]] = -np.inf
                    best.add(those, scores, q_ids[part])
        yield best.listed(side_ids)
    return run


def _collect_side(side: DataFrame, id_col: str, vec_col: str):
    pdf = side.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("v")).toPandas()
    ids = pdf["id"].to_numpy(dtype=np.int64)
    return ids, _matrix(pdf["v"].tolist())


def _chunks(side: DataFrame, id_col: str, max_rows: int):
    """Yield side chunks, each with a checked row count of at most ``max_rows``."""
    total = side.count()
    if total <= max_rows:
        yield side
        return
    n = max(2, math.ceil(total / max_rows) * 2)
    while True:
        bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(n))
        sizes = side.groupBy(bucket.alias("b")).count().collect()
        if all(r["count"] <= max_rows for r in sizes):
            break
        n *= 2
    for r in sizes:
        yield side.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(n)) == F.lit(r["b"]))


def blocked_top_k(stream: DataFrame, stream_id: str, stream_vec: str,
                  side: DataFrame, side_id: str, side_vec: str, k: int, *,
                  by: str = "stream", metric: str = "dot", exclude_same_id: bool = False,
                  skip: str | None = None, max_side_rows: int = MAX_SIDE_ROWS) -> DataFrame:
    """Exact top-k pairs: ``key_id, rank, match_id, score``.

    ``by="stream"`` keys results by streamed rows, ``by="side"`` by side
    rows. ``metric`` is 'dot' (float score), 'exact dot' (double score, the same
    for equal vectors to the last bit) or 'cosine' (double score; zero vectors
    should be filtered out by the caller). ``exclude_same_id`` skips
    pairs of equal ids (a user is not its own neighbour). With ``by="stream"``, ``skip``
    names an array column of side ids that a streamed row must not get.
    """
    if by not in ("stream", "side"):
        raise ValueError("by must be 'stream' or 'side'")
    if skip and by == "side":
        raise ValueError("skip needs by='stream'")
    spark = stream.sparkSession
    score_type = T.FloatType() if metric == "dot" else T.DoubleType()
    schema = T.StructType([
        T.StructField("key_id", T.LongType(), False),
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("match_id", T.LongType(), False),
        T.StructField("score", score_type, False),
    ])
    stream_in = stream.select(F.col(stream_id).cast("long").alias(stream_id), F.col(stream_vec), *([skip] if skip else []))
    # A saved model is a few files; the work on its rows is not small.
    stream_in = stream_in.repartition(spark.sparkContext.defaultParallelism, stream_id)
    kernel = partial(_by_stream_kernel, skip=skip) if by == "stream" else _by_side_kernel
    parts = []
    for chunk in _chunks(side, side_id, max_side_rows):
        b = spark.sparkContext.broadcast(_collect_side(chunk, side_id, side_vec))
        parts.append(stream_in.mapInPandas(kernel(b, k, metric, exclude_same_id, stream_id, stream_vec), schema))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    if by == "side" or len(parts) > 1:
        merged = top_per_key(result.drop("rank"), "key_id", [F.desc("score"), F.asc("match_id")], k)
        result = merged.select("key_id", "rank", "match_id", "score")
    return result


# Rows of either side that one task of ``paired_top_k`` scores, at most about.
KEY_BLOCK, MATCH_BLOCK = 16_384, 262_144


def _pair_kernel(k: int):
    def side(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.combine_chunks().sort_by("id")  # of equal scores the first then stay, and later ones need no sorting
        vectors = rows.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return rows.column("id").to_numpy(), _unit_rows(vectors.reshape(len(rows), -1))

    def run(keys: pa.Table, matches: pa.Table) -> pa.Table:
        parts = [pd.DataFrame({"key_id": np.zeros(0, np.int64), "match_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(keys) and len(matches) and k > 0:
            (key_ids, key_rows), (match_ids, match_rows) = side(keys), side(matches)
            for lo in range(0, len(key_ids), KEYS_TOGETHER):
                own, rows = key_ids[lo:lo + KEYS_TOGETHER], key_rows[lo:lo + KEYS_TOGETHER]
                best, every = _Best(len(own), k, "cosine"), np.arange(len(own))
                for first in range(0, len(match_ids), MATCHES_TOGETHER):
                    ids = match_ids[first:first + MATCHES_TOGETHER]
                    scores = rows @ match_rows[first:first + MATCHES_TOGETHER].T
                    left, right = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
                    for i in np.flatnonzero(left < right):
                        scores[i, left[i]:right[i]] = -np.inf
                    best.add(every, scores, ids)
                parts.append(best.listed(own).drop(columns="rank"))
        return pa.Table.from_pandas(pd.concat(parts), preserve_index=False)
    return run


def paired_top_k(keys: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """``key_id, rank, match_id, score``: the k rows of ``matches`` with the highest cosine for each of ``keys``.

    Both have ``id`` and ``features``, and both may grow with the data. So both are dealt
    into blocks of bounded size, and each task scores one block of each; no vector passes
    through the driver. Rows of equal ids never match, and ties go to the smaller id.
    """
    count = lambda side, size: max(1, math.ceil(side.count() / size))
    n_keys, n_matches = count(keys, KEY_BLOCK), count(matches, MATCH_BLOCK)

    def dealt(side: DataFrame, own: str, n: int, other: str, others: int):
        rows = side.select(F.col("id").cast("long").alias("id"), F.col("features").alias("features"), F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(n)).cast("int").alias(own))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("key_block", "match_block")

    found = (dealt(keys, "key_block", n_keys, "match_block", n_matches)
             .cogroup(dealt(matches, "match_block", n_matches, "key_block", n_keys))
             .applyInArrow(_pair_kernel(k), "key_id long, match_id long, score double"))
    return top_per_key(found, "key_id", [F.desc("score"), F.asc("match_id")], k).select("key_id", "rank", "match_id", "score")
