"""Groups of documents whose sets of word shingles are nearly equal.

Two sets with Jaccard similarity t share a shingle among the first
n - ceil(t n) + 1 of each, under *any* order of all shingles. So one order after
another thins the documents out. The first puts shingles that only one document
has first, as far as a fixed part of all hash values tells; it rules out nearly
every document without a partner at little cost. Two more put rare shingles first,
so that common passages do not bring strangers together, and break ties in
different ways. Documents stay candidates only if they meet under both.

What remains is compared in full. Documents that share leading shingles form
clusters; a large cluster is compared block by block, so that a task holds two
blocks at most, and a task returns links that join its groups, not all pairs.
Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recflow.llm.common import WorkTables, raw, stored, with_ids_of
from recflow.llm.components import components
from recflow.llm.shingles import mixed, shingle_sets
from recflow.llm.tokens import slices

#: Sets that are compared with each other at once.
BLOCK = 512


def _summaries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    part = np.uint64((5 + 1.5 * (100 - percent)) / 100 * (1 << 64) if percent > 40 else (1 << 64) - 1)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part_of for whole in batches for part_of in slices(whole)):
            sets = shingle_sets(raw(batch.column(1)), width)
            low = [s[:np.searchsorted(s, part)].view(np.int64) for s in sets]
            digests = np.array([mixed(s, 2).sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()), pa.array(low, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "low"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(summarise, "doc_id long, n_shingles long, node long, low array<long>")


def _leading(percent: int) -> Column:
    """How many shingles of a set must hold one of any partner's."""
    return F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1


def _shared(sets: DataFrame, tokens: str) -> DataFrame:
    """``node``, ``token`` and ``n`` of the tokens that several sets have."""
    count = F.count("*").over(Window.partitionBy("token"))
    return sets.select("node", F.explode(tokens).alias("token")).withColumn("n", count).where("n > 1")


def _clusters(sets: DataFrame, tokens: str, name: str) -> DataFrame:
    """Sets that share a leading token, directly or through others, under one name."""
    hub = F.min("node").over(Window.partitionBy("token"))
    meets = sets.select("node", F.explode(F.slice(tokens, 1, F.col("lead"))).alias("token")).withColumn("hub", hub)
    linked = components(meets.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return linked.union(linked.select(F.col("root"), F.col("root")).distinct()).withColumnRenamed("root", name)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.view(np.int64) for s in shingle_sets(raw(batch.column(1)), width)], pa.list_(pa.int64()))], ["node", "tokens"])

    return docs.mapInArrow(whole_sets, "node long, tokens array<long>")


def _links(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        nodes, sizes, block = (table.column(c).to_numpy() for c in ("node", "n_shingles", "block"))
        tokens = table.column("tokens").combine_chunks()
        values, lengths = tokens.flatten().to_numpy(), np.diff(tokens.offsets.to_numpy())
        order, owner = np.argsort(values, kind="stable"), np.repeat(np.arange(len(nodes)), lengths)
        names = np.cumsum(np.concatenate([[0], np.diff(values[order]) != 0])) if len(values) else order
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        for start in range(0, int(names[-1]) + 1 if len(names) else 0, 4096):
            a, b = np.searchsorted(names, (start, start + 4096))
            has = np.zeros((len(nodes), 4096), np.float32)
            has[owner[order[a:b]], names[a:b] - start] = 1
            common += has @ has.T
        near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(near, True)
        if block.min() != block.max():  # pairs within a block are another task's
            near &= (block[:, None] != block[None, :]) | np.eye(len(nodes), dtype=bool)
        root = np.arange(len(nodes))
        while True:
            best = np.where(near, root[None, :], len(nodes)).min(axis=1)
            if (best == root).all():
                break
            root = best
        return pa.table({"a": nodes[root != np.arange(len(nodes))], "b": nodes[root[root != np.arange(len(nodes))]]})

    return compare


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents link if their shingles of ``width`` words have a Jaccard similarity of
    ``percent`` or more. Texts without words (null, empty) link with nothing. Every row
    gives a row; rows without an id take part and get their group's smallest id, if any.
    ``docs`` needs ``doc_id`` and ``text``, and an empty table gives no rows.
    """
    with WorkTables() as work:
        rows = work.stored(_summaries(docs, width, percent), "set-summaries")
        sets = rows.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("low").alias("low"))
        shared = _shared(sets, "low").groupBy("node").agg(F.count("*").alias("n_shared"))
        sizes = rows.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first(F.size("low")).alias("n_low"))
        sets = work.stored(sizes.join(shared, "node", "left").where(F.col("n_low") - F.coalesce("n_shared", F.lit(0)) < _leading(percent)), "candidates")
        chosen = sets.where("doc_id is not null").select("doc_id", "node")
        texts = with_ids_of(docs.select(F.col("doc_id").cast("long"), "text"), chosen).join(chosen, "doc_id").select("node", "text")
        whole = work.stored(_sets(texts, width), "whole-sets")

        # Shingles of one document alone come first in these orders; only their number matters.
        in_order = lambda key: F.expr("transform(array_sort(collect_list(struct(n, %s as by, token))), x -> x.token)" % key)
        shared = _shared(whole, "tokens").groupBy("node").agg(in_order("token").alias("tokens"), in_order("xxhash64(token)").alias("again")).join(sets.select("node", "n_shingles"), "node")
        lead = _leading(percent) - (F.col("n_shingles") - F.size("tokens"))
        shared = work.stored(shared.withColumn("lead", lead.cast("int")).where("lead > 0"), "shared-sets")
        clusters = _clusters(shared, "tokens", "one").join(_clusters(shared, "again", "other"), "node").select("node", F.xxhash64("one", "other").alias("root"))
        clusters = work.stored(clusters, "clusters")
        sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        placed = shared.join(clusters, "node").join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        pairs = pairs.select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "n_shingles", "tokens")
        links = pairs.groupBy("root", "low", "high").applyInArrow(_links(percent), "a long, b long")

        groups = components(links)
        named = rows.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("group", F.coalesce("root", "node"))
        named = stored(named.select("doc_id", "n_shingles", "group"), "named")
    smallest = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return named.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce(alone, "smallest").alias("component_id"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id.

    Rows without an id cannot be told apart and stay. Of rows that repeat id and text one stays;
    different texts under one id all stay if one of them is its group's first.
    """
    first = stored(near_copies(docs, width, percent).where("doc_id = component_id").select(F.col("doc_id").alias("of_group")).distinct(), "first-of-group")
    named = docs.where("doc_id is not null").alias("doc").join(first.alias("first"), F.col("doc.doc_id") == F.col("first.of_group"), "left_semi")
    return named.dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
