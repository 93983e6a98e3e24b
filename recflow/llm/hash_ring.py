"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of a ring of hash values. A row belongs to the shard
whose arc its hash falls in; what a full shard cannot take moves clockwise to
the next arc of a shard that has room. Only counts by arc reach the driver:
their number is ``shards`` times ``nodes``, whatever the size of the table.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places on the ring. Nodes and rows fall on them by hash.
CELLS = 1 << 13


def _ring(shards: int, nodes: int) -> list[int]:
    """The shard that owns each cell: that of the first node at or after it.

    Nodes depend on the shard and the node's number alone, so another shard
    leaves the others where they are.
    """
    at: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            at.setdefault(zlib.crc32(f"shard {shard}, node {node}".encode()) % CELLS, shard)
    owners, owner = [0] * CELLS, at[min(at)]
    for cell in reversed(range(CELLS)):
        owners[cell] = owner = at.get(cell, owner)
    return owners


def _deal(owners: list[int], counts: list[int], shards: int, slack: float) -> list[dict]:
    """Which ranks of each arc go to which shard, and the first slot they take there."""
    total, home = sum(counts), [0] * shards
    for owner, n in zip(owners, counts):
        home[owner] += n
    room = [total // shards] * shards
    for shard in sorted(range(shards), key=lambda s: -home[s])[: total % shards]:
        room[shard] += 1
    room = [r + int(slack * total / shards) for r in room]
    filled, plan, over = [0] * shards, [], []

    def take(arc: int, first: int, n: int, shard: int) -> int:
        took = min(n, room[shard] - filled[shard])
        if took:
            plan.append({"arc": arc, "first": first, "last": first + took - 1, "shard": shard, "slot": filled[shard]})
            filled[shard] += took
        return took

    for arc, (owner, n) in enumerate(zip(owners, counts)):
        took = take(arc, 0, n, owner)
        if took < n:
            over.append((arc, took, n - took))
    for arc, first, n in over:
        at = arc
        while n:
            at = (at + 1) % len(owners)
            took = take(arc, first, n, owners[at])
            first, n = first + took, n - took
    return plan


def assign_shards(rows: DataFrame, keys: list[str], shards: int = 16, nodes: int = 32, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (0, 1, 2, ... within the shard).

    No shard gets more than (1 + ``slack``) times an equal part of the rows; with
    ``slack`` 0, row counts differ by one at most. ``keys`` should tell rows apart;
    rows that are equal in all of them share an arc, in any order. Null keys are
    keys like others, an empty table gives no rows, and columns of ``rows`` named
    like new ones are replaced.
    """
    owners = _ring(shards, nodes)
    placed = rows.select(F.struct("*").alias("row"), F.xxhash64(*keys).alias("hash")).withColumn("arc", F.pmod("hash", F.lit(CELLS)).cast("int"))
    counts = {r["arc"]: r["count"] for r in placed.groupBy("arc").count().collect()}
    plan = _deal(owners, [counts.get(a, 0) for a in range(CELLS)], shards, slack)
    parts = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<arc:int,first:long,last:long,shard:int,slot:long>>"))).withColumnRenamed("arc", "of_arc")
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("arc").orderBy("hash", *(F.col(f"row.{k}") for k in keys))) - 1)
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    return (ranked.join(F.broadcast(parts), (F.col("arc") == F.col("of_arc")) & F.col("rank").between(F.col("first"), F.col("last")))
            .select(*kept, "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))
