"""A quality classifier on statistics of whole texts.

Random Fourier features stand in for a Gaussian kernel over the statistics. Each
partition of the labelled texts adds up its part of the normal equations of ridge
regression, so labels of any number take the same memory. Labelled texts that the
regression has not seen calibrate its scores by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import raw, stored
from recflow.llm.tokens import slices

_KINDS = np.zeros((256, 8))
for _kind, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>", b".,;:'\"-()", b"!?", b" \t\n\x0b\x0c\r", range(128, 256))):
    _KINDS[list(_chars), _kind] = 1
STATISTICS = 15


def statistics(text: bytes) -> tuple[float, ...]:
    """Numbers about words and lines; ``_table`` adds the shares of kinds of characters."""
    words, lines = text.split(), text.split(b"\n")
    n, distinct = len(words), len(set(words))
    return (np.log1p(n), len(text) / (n + 1), distinct / (n + 1), distinct / np.sqrt(n + 1), len(set(lines)) / len(lines), np.log1p(n / len(lines)), len(set(zip(words, words[1:]))) / (n + 1))


def _table(texts: list[bytes]) -> np.ndarray:
    counts = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]) @ _KINDS
    return np.hstack([np.array([statistics(t) for t in texts]), counts / (counts.sum(axis=1, keepdims=True) + 1)])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``; a null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(_table(raw(batch.column(1)))), pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, stats array<double>")


class Kernel:
    """Random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int, width: float, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 0, spread, 1.0)
        self.waves, self.phases = random.normal(0, 1 / width, (len(mean), features)), random.uniform(0, 2 * np.pi, features)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.spread, -6, 6)
        return np.hstack([np.cos(z @ self.waves + self.phases) * np.sqrt(2 / len(self.phases)), np.ones((len(z), 1))])


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


def score_quality(docs: DataFrame, labels: DataFrame, features: int = 256, width: float = 3.0, ridge: float = 1e-3, parts: int = 16, seed: int = 11) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1: how likely a text is to have label 1.

    ``labels`` has ``doc_id`` and ``label`` of the documents to learn from. Only texts
    are scored on; ids serve to find labels. Repeated rows are scored each, null and
    empty texts too. Labels that are null or have no document are left out. Without
    labels every score is 0.5, and an empty table gives no rows.
    """
    stats = stored(with_statistics(docs), "text-statistics")
    size = stats.agg(*(f(F.get("stats", F.lit(i))).alias(f"{name}{i}") for i in range(STATISTICS) for name, f in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    mean, spread = (np.array([size[f"{name}{i}"] or 0.0 for i in range(STATISTICS)]) for name in ("mean", "spread"))
    kernel = Kernel(mean, spread, features, width, seed)
    labelled = stats.join(labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label")), "doc_id")
    labelled = labelled.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(5 * parts)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = kernel(_rows(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    fit, rest = labelled.where(f"part >= {parts}"), labelled.where(f"part < {parts}")
    sums = fit.select("stats", "label", "part").repartition(parts, "part").select("stats", "label").mapInArrow(add_up, "sums binary").collect()  # ``parts`` rows of fixed size
    total = sum((np.frombuffer(r["sums"]).reshape(features + 1, -1) for r in sums), np.zeros((features + 1, features + 2)))
    weights = np.linalg.solve(total[:, :-1] + ridge * max(total[-1, -2], 1) / features * np.eye(features + 1), total[:, -1])

    def score_raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.round(kernel(_rows(batch.column(0))) @ weights, 4)), batch.column(1)], ["raw", "label"])

    raw_scores = stored(rest.select("stats", "label").mapInArrow(score_raw, "raw double, label double").groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")), "raw-scores")
    if raw_scores.isEmpty():
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    steps = IsotonicRegression(weightCol="weight").fit(raw_scores.select(array_to_vector(F.array("raw")).alias("features"), "label", "weight"))
    borders, levels = steps.boundaries.toArray(), steps.predictions.toArray()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rough = kernel(_rows(batch.column(1))) @ weights
            fine = 0.99 * np.interp(rough, borders, levels) + 0.01 * np.clip(rough, 0, 1)  # keeps the order within a step
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fine)], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")
