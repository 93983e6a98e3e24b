"""Connected components of a graph in a table, by alternating star operations.

Every round links nodes straight to the smallest neighbour that they know of, so
chains shrink fast and no node's neighbours are ever gathered in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recflow.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, from edges ``a``, ``b``; roots themselves have no row."""
    smallest = F.least("a", F.min("b").over(Window.partitionBy("a")))
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.withColumn("m", smallest).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.withColumn("m", smallest).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = stored(small.where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
