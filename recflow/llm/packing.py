"""Packing of tokenised documents into sequences of fixed capacity.

Bin packing by large-item matching. Pieces above a third of the capacity can
share a sequence with one other such piece at most, so these are matched
greedily, the largest first with the largest partner that fits. Smaller pieces
then go, largest first, to the smallest gap that holds them.

Lengths are whole numbers up to the capacity, so the plan is made from a count
for each length. It has a few thousand rows for a table of any size, and Spark
deals the pieces out by their rank among those of equal length.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recflow.llm.common import stored
from recflow.llm.tokens import encoder, slices

PIECE = "doc_id long, piece int, start long, length long, ids binary"
_PLAN = "array<struct<of_length:long,first:long,last:long,sequence:long,each:long,at:long>>"


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_bytes: int = 4, plain_marks: bool = False) -> DataFrame:
    """Rows of ``PIECE``: a document's ids and ``end_id``, cut into pieces if longer than ``capacity``.

    All pieces but the first then have full length. A null or empty text is its
    ``end_id`` alone. Ids are little-endian unsigned integers of ``id_bytes``, 2 or 4;
    a vocabulary that does not fit in them is an error. ``plain_marks`` as for ``Encoder``.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary, plain_marks)
        if coder.size > 1 << 8 * id_bytes:
            raise ValueError(f"{coder.size} ids do not fit in {id_bytes} bytes each")
        for batch in (part for whole in batches for part in slices(whole)):
            out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), coder.encode(texts)):
                ids = np.frombuffer(ids + end, "<u4").astype(f"<u{id_bytes}").tobytes()
                size, start, piece = len(ids) // id_bytes, 0, 0
                while start < size:
                    stop = start + ((size - start - 1) % capacity + 1)
                    for k, v in zip(out, (doc_id, piece, start, stop - start, ids[id_bytes * start:id_bytes * stop])):
                        out[k].append(v)
                    start, piece = stop, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], list(out))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def plan(counts: dict[int, int], capacity: int) -> list[dict]:
    """Where the pieces of each length go, from how many there are.

    A row sends the pieces ranked ``first`` to ``last`` among those of ``of_length``
    to the sequences from ``sequence`` on, ``each`` to a sequence, from offset ``at``.
    """
    left, rows, taken = dict(counts), [], defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: first sequence and number of sequences
    opened = 0

    def put(length: int, sequence: int, n: int, each: int, at: int) -> None:
        rows.append({"of_length": length, "first": taken[length], "last": taken[length] + n - 1, "sequence": sequence, "each": each, "at": at})
        taken[length] += n
        left[length] -= n

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, capacity - length) and left[x] > (x == length)), None)
            if partner is None:
                n = left[length]
                put(length, opened, n, 1, 0)
            else:
                n = left[length] // 2 if partner == length else min(left[length], left[partner])
                put(length, opened, n, 1, 0)
                put(partner, opened, n, 1, length)
            gaps[capacity - length - (partner or 0)].append((opened, n))
            opened += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = next((g for g in range(length, capacity) if gaps.get(g)), capacity)
            each = min(gap // length, left[length])
            if gap == capacity:
                sequence, room = opened, left[length] // each
                opened += room
            else:
                sequence, room = gaps[gap].pop()
            n = min(room, left[length] // each)
            put(length, sequence, n * each, each, capacity - gap)
            gaps[gap - each * length].append((sequence, n))
            if n < room:
                gaps[gap].append((sequence + n, room - n))
    return rows


def pack(pieces: DataFrame, capacity: int = 1024, buckets: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``, and may carry its ids. It is
    read twice, so it should be a stored table. Other columns may have any names but those
    two. Repeated rows are packed each; an empty table gives no rows.
    """
    spark = pieces.sparkSession
    dealt = pieces.select(F.struct("*").alias("own"), "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).alias("bucket"))
    counts = stored(dealt.groupBy("length", "bucket").agg(F.count("*").alias("n")), "piece-counts")  # at most capacity x buckets rows
    rows = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(F.col("length").alias("base_length"), F.col("bucket").alias("base_bucket"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    plan_rows = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), _PLAN)))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("own.doc_id", "own.piece")) - 1)
    ranked = (ranked.join(F.broadcast(bases), (F.col("length") == F.col("base_length")) & (F.col("bucket") == F.col("base_bucket")))
              .withColumn("rank", F.col("rank") + F.col("base")))
    k = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan_rows), (F.col("length") == F.col("of_length")) & F.col("rank").between(F.col("first"), F.col("last")))
            .select("own.*", (F.col("sequence") + F.floor(k / F.col("each"))).alias("sequence_id"), (F.col("at") + k % F.col("each") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its ids as binary, and the documents in it with their lengths."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["ids"]))
    return grouped.select("sequence_id", F.expr("parts.doc_id").alias("doc_ids"), F.expr("parts.length").alias("lengths"), ids.alias("ids"))
