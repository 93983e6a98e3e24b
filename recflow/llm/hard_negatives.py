"""Hard negatives: rows of other labels that score almost as high as an anchor's best matches.

Scores are inner products of integer vectors, worked out without multiplying. A
candidate is stored as bit planes: one bit of all its components, eight of them to a
byte. For eight components of an anchor, a table holds the sum of each of the 256
subsets (the "Four Russians" method). A byte of a plane looks its sum up there; the
sums of a plane are shifted by its place and added, and the result is exact.

Anchors and candidates are dealt into blocks of bounded size, and each task scores one
block of each. It keeps a few rows an anchor, which a second step merges. So no task
holds all of either side, and a score never becomes a row unless it may be returned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import stored
from recflow.operators.interactions import top_per_key

#: Rows of a block at most.
CANDIDATES, ANCHORS = 1 << 14, 1 << 11
#: Anchors whose tables are in use at once, and candidates that look them up: both fit a core's cache.
_TOGETHER, _SLICE = 64, 1024
#: Scores are longs.
_LARGEST = (1 << 63) - 1


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Integer vectors (rows) as ``planes`` bits of two's complement, eight components to a byte."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    bits = values[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(packed.shape[1])
    weights[-1] *= -1
    return np.einsum("npd,p->nd", bits, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight components, the sums of their 256 subsets: (groups, 256, anchors)."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + groups[:, i, None]
    return sums


def scores(packed: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and anchors (columns)."""
    out = np.zeros((len(packed), sums.shape[2]), sums.dtype)
    planes = packed.shape[1]
    for first in range(0, len(packed), _SLICE):
        part, total = packed[first:first + _SLICE], out[first:first + _SLICE]
        found = np.empty_like(total)
        for plane in range(planes - 1, -1, -1):  # from the sign down: shift what there is, add the next plane
            total <<= 1
            for group, table in enumerate(sums):
                np.take(table, part[:, plane, group], axis=0, out=found, mode="clip")
                if plane == planes - 1:
                    total -= found
                else:
                    total += found
    return out


class _Block:
    """The rows of one side of a task as arrays, in the order in which ties are decided."""

    def __init__(self, rows: pa.Table, planes: int) -> None:
        rows = rows.combine_chunks().sort_by([("vec_id", "ascending"), ("row", "ascending")])
        self.row, self.vec_id, self.label = (rows.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        self.packed = np.frombuffer(b"".join(rows.column("planes").to_pylist()), np.uint8).reshape(rows.num_rows, planes, -1)
        self.rows = rows


def _best(score: np.ndarray, of: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` greatest scores of each group ``of``; of equal ones, the first."""
    at = np.lexsort((-score, of))
    start = np.searchsorted(of[at], of[at])
    return at[np.arange(len(at)) - start < count]


def _table(parts: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c) for c in columns], names)


def _match(count: int, planes: int, dtype: type):
    """Each anchor's best rows of its own label in a block."""

    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and anchors.num_rows:
            rows, asked = _Block(candidates, planes), _Block(anchors, planes)
            values = unpack_planes(asked.packed).astype(dtype)
            for label in np.intersect1d(asked.label, rows.label):
                at, those = np.flatnonzero(rows.label == label), np.flatnonzero(asked.label == label)
                for of in np.split(those, range(_TOGETHER, len(those), _TOGETHER)):
                    found = scores(rows.packed[at], subset_sums(values[of])).astype(np.int64)
                    itself = rows.row[at][:, None] == asked.row[of]
                    found[itself] = -_LARGEST
                    place = max(0, len(at) - count)
                    top, anchor = np.nonzero((found >= np.partition(found, place, axis=0)[place]) & ~itself)
                    best = _best(found[top, anchor], anchor, count)
                    top, anchor = top[best], anchor[best]
                    out.append([asked.row[of[anchor]], rows.vec_id[at[top]], rows.row[at[top]], found[top, anchor]])
        return _table(out, ["anchor", "vec_id", "row", "score"])

    return run


def _contrast(count: int, least: int, most: int, planes: int, dtype: type):
    """For each anchor and positive, the best rows of other labels in a block that score close enough."""

    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and anchors.num_rows:
            rows, asked = _Block(candidates, planes), _Block(anchors, planes)
            values, positives = unpack_planes(asked.packed).astype(dtype), asked.rows.column("positives").to_pylist()
            most_positives = max(map(len, positives))
            ids, limits, low, high = np.zeros((4, most_positives, len(positives)), np.int64)
            there = np.zeros(ids.shape, bool)
            for i, found in enumerate(positives):
                for place, p in enumerate(found):
                    ids[place, i], limits[place, i], there[place, i] = p["vec_id"], p["score"], True
                    low[place, i], high[place, i] = (max(-_LARGEST, min(x, _LARGEST)) for x in (-(-least * p["score"] // 100), most * p["score"] // 100))
            lowest, highest = np.where(there, low, _LARGEST).min(axis=0), np.where(there, high, -_LARGEST).max(axis=0)
            for of in np.split(np.arange(len(positives)), range(_TOGETHER, len(positives), _TOGETHER)):
                found = scores(rows.packed, subset_sums(values[of])).astype(np.int64)
                at, anchor = np.nonzero((lowest[of] <= found) & (found <= highest[of]) & (rows.label[:, None] != asked.label[of]))
                score, anchor = found[at, anchor], of[anchor]
                for place in range(most_positives):
                    fits = np.flatnonzero(there[place, anchor] & (low[place, anchor] <= score) & (score <= high[place, anchor]))
                    fits = fits[_best(score[fits], anchor[fits], count)]
                    of_fit, at_fit = anchor[fits], at[fits]
                    out.append([asked.row[of_fit], asked.vec_id[of_fit], np.full(len(fits), place), ids[place, of_fit], limits[place, of_fit],
                                rows.vec_id[at_fit], rows.row[at_fit], score[fits]])
        return _table(out, ["anchor", "anchor_id", "place", "positive_id", "positive_score", "vec_id", "row", "score"])

    return run


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _packed(vectors: DataFrame, anchors: Column, scale: int) -> tuple[DataFrame, int, type]:
    """Rows that take part, numbered and with their planes; how many planes; a type that holds all scores."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchors, F.lit(False)).alias("asks"), whole.alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    span = rows.agg(F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias("high"), F.max(F.size("v")).alias("width"),
                    F.max(length).alias("longest"), F.max(F.when(F.col("asks"), length)).alias("asked")).first()
    low, high, width = int(span["low"] or 0), int(span["high"] or 0), max(1, span["width"] or 0)
    planes = max(high.bit_length(), (~low if low < 0 else low).bit_length()) + 1
    bound = 1.001 * (span["longest"] or 0) * (span["asked"] or 0)  # no inner product is larger; sums on the way to it may wrap around
    if bound >= _LARGEST:
        raise ValueError(f"components from {low} to {high} are too large for exact scores; use a smaller scale")

    def pack(batches):
        for batch in batches:
            lists = batch.column(3)
            sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            full = np.zeros((batch.num_rows, width), np.int64)
            full[np.arange(width) < sizes[:, None]] = values
            packed = pa.array([p.tobytes() for p in pack_planes(full, planes)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed], ["vec_id", "label", "asks", "planes"])

    numbered = rows.mapInArrow(pack, "vec_id long, label long, asks boolean, planes binary").withColumn("row", F.monotonically_increasing_id())
    return stored(numbered, "bit-planes"), planes, np.int32 if bound < 1 << 31 else np.int64


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is true for the rows to
    find negatives for. Components times ``scale`` are rounded down. An anchor's positives
    are the ``positives`` other rows of its label with the highest scores. For each, the
    result has the ``negatives`` highest rows of other labels that score from ``least`` to
    ``most`` percent of the positive. Ties go to the smaller ``vec_id``.

    Rows with a null id or label, or a vector that is null or has a component that is null or not
    finite, take no part. Shorter vectors count as if zeros followed. Rows that repeat an
    id are rows of their own. Other columns do not matter; an empty table gives no rows.
    Scores that may not fit a long are an error.
    """
    rows, planes, dtype = _packed(vectors.select("vec_id", "label", "embedding", anchors.alias("asks")), F.col("asks"), scale)
    size = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asks")).first()
    blocks, sides = max(1, math.ceil(size["all"] / CANDIDATES)), max(1, math.ceil(size["asks"] / ANCHORS))
    dealt = lambda of, own, n, other, others: of.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    candidates = dealt(rows, "block", blocks, "side", sides).groupBy("side", "block")
    against = lambda asked, kernel, schema: candidates.cogroup(dealt(asked, "side", sides, "block", blocks).groupBy("side", "block")).applyInArrow(kernel, schema)
    order = [F.desc("score"), F.asc("vec_id"), F.asc("row")]

    matches = against(rows.where("asks"), _match(positives, planes, dtype), "anchor long, vec_id long, row long, score long")
    matches = top_per_key(matches, "anchor", order, positives)
    matches = matches.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    asked = stored(rows.where("asks").join(matches, F.col("row") == F.col("anchor")).drop("anchor"), "positives")

    found = against(asked, _contrast(negatives, least, most, planes, dtype),
                    "anchor long, anchor_id long, place long, positive_id long, positive_score long, vec_id long, row long, score long")
    return top_per_key(found, ["anchor", "place"], order, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
