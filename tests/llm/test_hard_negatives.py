"""Hard negatives against plain products and sorting."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, row string, planes string"


def brute_force(rows, every, scale=256):
    rows = [(i, [math.floor(scale * x) for x in v], l) for i, v, l in rows if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for k, (i, v, l) in enumerate(rows):
        if i % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, n, m) for n, (j, w, m) in enumerate(rows) if n != k)
        for p in [r for r in ranked if r[3] == l][:5]:
            near = [r for r in ranked if r[3] != l and 80 * -p[0] <= 100 * -r[0] <= 100 * -p[0]][:5]
            out += [(i, p[1], rank, r[1], -p[0], -r[0]) for rank, r in enumerate(near, 1)]
    return sorted(out)


def rows_of(seed, n, dim, labels, spread):
    random = np.random.default_rng(seed)
    centre = random.standard_normal(dim)
    vectors = (centre + spread * random.standard_normal((n, dim))).astype(np.float32)
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1)[:, None] * 8).astype(np.float32) / 8  # coarse, so that scores tie
    return [(i, v.tolist(), int(l)) for i, v, l in zip(range(n), vectors, random.integers(0, labels, n))]


@pytest.mark.parametrize("dim,labels,spread", [(64, 10, 0.5), (13, 2, 2.0), (8, 400, 0.3)])
def test_same_as_brute_force_in_many_blocks(spark, monkeypatch, dim, labels, spread):
    monkeypatch.setattr(hn, "CANDIDATES", 150)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    rows = rows_of(dim, 700, dim, labels, spread)
    rows += [(1000, None, 1), (1001, [None] + [0.5] * (dim - 1), 1), (1002, [math.nan] * dim, 1), (1003, [math.inf] * dim, 0), (1004, [0.5] * dim, None), (1005, [0.5] * (dim - 1), 1), (None, [0.5] * dim, 1)]
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = sorted(map(tuple, hn.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    assert got == brute_force(rows, 10) and got


def test_repeated_rows_and_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.1], 2), (1, [1.0, 0.1], 2)]
    find = lambda rows: sorted(map(tuple, hn.mine_negatives(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), F.col("vec_id") == 0).collect()))
    assert find(rows) == [(0, 0, 1, 1, 65536, 65536), (0, 0, 1, 1, 65536, 65536), (0, 0, 2, 1, 65536, 65536), (0, 0, 2, 1, 65536, 65536)]
    assert find(rows[:1]) == find(rows[1:]) == find([]) == []
    with pytest.raises(ValueError):
        find([(0, [1e9], 1)])


def test_blocks_meet_when_partitions_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(hn, "CANDIDATES", 100)
    rows, joined = rows_of(4, 300, 8, 4, 0.4), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")
    try:
        got = hn.mine_negatives(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.unset(joined)
    assert sorted(map(tuple, got)) == brute_force(rows, 10) and got


@pytest.mark.parametrize("largest", [30.0, 5_000.0, 900_000.0])
def test_large_components_are_scored_exactly(spark, largest):
    rows = [(i, [x * largest for x in v], l) for i, v, l in rows_of(3, 300, 16, 4, 0.4)]
    rows += [(300 + i, v, (l + 1) % 4) for i, v, l in rows[:50]]  # equal vectors, so that scores tie
    got = hn.mine_negatives(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


@pytest.mark.parametrize("low,high", [(-1, 0), (0, 1), (-200, 130), (-(1 << 18), 1 << 18)])
def test_scores_are_exact_products(low, high):
    random = np.random.default_rng(high)
    rows, anchors = random.integers(low, high + 1, (3000, 24)), random.integers(low, high + 1, (7, 24))
    planes = max(abs(low), high).bit_length() + 1
    packed = hn.pack_planes(rows, planes)
    assert (hn.unpack_planes(packed) == rows).all()
    assert (hn.scores(packed, hn.subset_sums(anchors)) == rows @ anchors.T).all()
