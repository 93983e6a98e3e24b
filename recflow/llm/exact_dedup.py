"""Removal of documents whose text was there before, white space aside.

Texts are equal if they are once each run of white space is one blank; what is
compared is the SHA-256 of that form. The distinct digests of earlier documents are
kept under a minimal perfect hash, in parts of bounded size: a slot holds the whole
digest and the document that stays. A later digest asks for its slot and belongs to it
only if all bytes agree. Digests without a slot are new and form groups of their own.

Rows are added up by digest before any shuffle, so a text that a third of the documents
share costs a row a task. What is known of a text goes back to its documents by a join;
the few texts with very many copies are sent to all tasks instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import stored
from recflow.llm.perfect_hash import PerfectHash

#: Documents for each part of the index, on average.
PART_ROWS = 50_000
#: A text is common if it has more than this part of all rows; so there are fewer such texts than its inverse.
_COMMON = 1e-4
_GROUPS = "digest binary, keep_id long, n long"


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


def _keys(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def build_index(groups: DataFrame, parts: int) -> DataFrame:
    """One row for each part of the digests: ``part``, the hash's ``sizes`` and ``bits``, and what its slots hold.

    ``groups`` has each ``digest`` once, with ``keep_id``, the document that stays, and ``n``, how many share it.
    """

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        keys = _keys(rows.column("digest"))
        found = PerfectHash.build(keys)
        rows = rows.take(pa.array(np.argsort(found.numbers(keys))))
        columns = [[rows.column("part")[0].as_py()], [found.sizes], [found.bits], *([rows.column(c).to_pylist()] for c in ("digest", "keep_id", "n"))]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                        ["part", "sizes", "bits", "digests", "keep_ids", "counts"])

    schema = "part int, sizes array<long>, bits binary, digests array<binary>, keep_ids array<long>, counts array<long>"
    return groups.select(_part(parts), "digest", "keep_id", "n").groupBy("part").applyInArrow(build, schema)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("part")


def look_up(index: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    """``index`` and ``groups`` as one table of groups; of two documents that stay, the one with the smaller id does."""

    def merge(held: pa.Table, new: pa.Table) -> pa.Table:
        names = ["digest", "keep_id", "n"]
        new = new.select(names).combine_chunks()
        if not held.num_rows:
            return new
        of = PerfectHash(held.column("sizes")[0].as_py(), held.column("bits")[0].as_py())
        held = pa.table([held.column(c).combine_chunks().flatten() for c in ("digests", "keep_ids", "counts")], names)
        slot = of.numbers(_keys(new.column("digest"))) if new.num_rows else np.zeros(0, np.int64)
        asked = held.take(pa.array(np.maximum(slot, 0)))
        same = (slot >= 0) & pc.equal(asked.column("digest"), new.column("digest")).to_numpy()
        known, slot = new.filter(pa.array(same)), slot[same]
        more = np.zeros(held.num_rows, np.int64)
        more[slot] = known.column("n").to_numpy()
        back = np.full(held.num_rows, -1)
        back[slot] = np.arange(len(slot))
        ids = known.column("keep_id").combine_chunks().take(pa.array(back, mask=back < 0))
        held = pa.table([held.column("digest"), pc.min_element_wise(held.column("keep_id"), ids), pa.array(held.column("n").to_numpy() + more)], names)
        return pa.concat_tables([held, new.filter(pa.array(~same))])

    new = groups.select(_part(parts), "digest", "keep_id", "n")
    return new.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(lambda new, held: merge(held, new), _GROUPS)


def find_repeats(docs: DataFrame, earlier: Column) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` of each document.

    ``earlier`` is true for the documents whose digests are indexed; the others are looked
    up. Of equal texts the smallest id stays, so what was kept before stays if ids are given
    out in order. A null text is empty. A row without an id stays only if no equal text has
    one. ``group_size`` counts rows; those that repeat id and text are one document and give
    one row. Other columns do not matter, and an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), digest(F.col("text")).alias("digest"), F.coalesce(earlier, F.lit(False)).alias("earlier"))
    rows = stored(rows.groupBy("doc_id", "digest").agg(F.bool_or("earlier").alias("earlier"), F.count("*").alias("n")), "digests")
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = max(1, math.ceil(total / PART_ROWS))
    held, new = (rows.where(of).groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("n").alias("n")) for of in ("earlier", "not earlier"))
    groups = stored(look_up(build_index(held, parts), new, parts), "digest-groups").withColumnRenamed("n", "group_size")
    common = F.broadcast(groups.where(F.col("group_size") > _COMMON * total))
    rest = rows.join(common, "digest", "left_anti").join(groups.where(F.col("group_size") <= _COMMON * total), "digest")
    found = rows.join(common, "digest").unionByName(rest)
    return found.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_repeats(docs: DataFrame, earlier: Column) -> DataFrame:
    """``docs`` without those whose text an earlier document, or one with a smaller id, has.

    Rows that repeat id and text stay together.
    """
    gone = find_repeats(docs, earlier).where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("digest").alias("gone_digest"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(F.col("gone_id")) & (digest(docs["text"]) == F.col("gone_digest")), "left_anti")
