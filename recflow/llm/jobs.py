"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm import decontaminate, exact_dedup, fill_middle, hash_ring, jaccard_join, line_dedup, packing, quality_model, quality_rules, secret_spans, suffix_tree, token_files
from recflow.llm.common import documents, stored
from recflow.llm.tokens import default_vocabulary


def template_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the short lines on over one percent of its source's pages and the passages on two."""
    rows = line_dedup.drop_template_lines(documents(spark, data_dir))
    return rows.select("doc.doc_id", "doc.source", "text", "n_lines", "n_dropped")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the rules for its language and source."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs).select("doc.doc_id", *quality_rules.COUNTS, "base_failed", *quality_rules.RATIOS, "kept")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hash_ring.assign_shards(rows, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document go in sequences of at most 1,024."""
    pieces = packing.tokenised_pieces(documents(spark, data_dir), default_vocabulary())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(checked, "pieces"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document written to packed files and read back."""
    return token_files.read_token_files(token_files.write_token_files(documents(spark, data_dir), default_vocabulary()))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: three-word shingles, similarity of 90 percent or more."""
    return jaccard_join.near_copies(documents(spark, data_dir), width=3, percent=90)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    found = decontaminate.find_passages(documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hits = F.size("hits").cast("long")
    return found.select("doc.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def _remainder(by: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % by, F.lit(0))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a suffix tree and under single words, learned from six sevenths of them."""
    held_out = _remainder(7) == 2
    scores = suffix_tree.score_texts(documents(spark, data_dir).select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of two thirds of them."""
    held_out = _remainder(3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_quality(documents(spark, data_dir), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: those of known form, and more that a tagger finds by form and neighbours."""
    found = secret_spans.find_secrets(documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != secret_spans.TAGGED)
    return found.select("doc_id", *map(of_kind, secret_spans.KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def gap_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps, and the text that comes back from it."""
    made = fill_middle.fill_in_middle(documents(spark, data_dir))
    back = fill_middle.restored(F.col("text"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"), F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and the one that stays of those with its text; the lower half of all ids is indexed, the rest looked up."""
    docs = documents(spark, data_dir)
    middle = docs.agg(F.avg("doc_id")).first()[0] or 0.0
    found = exact_dedup.find_repeats(docs, F.col("doc_id") <= middle)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
