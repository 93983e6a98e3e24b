"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them in the
columns of the documents table; the last returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm import decontaminate, jaccard_join, line_dedup, packing, quality_rules
from recflow.llm.common import documents, stored
from recflow.llm.tokens import default_vocabulary


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def remove_templates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without their source's template lines; ``n_chars`` follows."""
    rows = line_dedup.drop_template_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return rows.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return jaccard_join.keep_one(docs, width=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 1,024 token ids, of two bytes each, with the documents in each."""
    return packing.sequences(packing.pack(stored(packing.tokenised_pieces(docs, default_vocabulary(), id_bytes=2, plain_marks=True), "pieces")))


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", remove_templates),
    ("n-gram Jaccard join", remove_near_copies),
    ("benchmark decontamination", remove_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
