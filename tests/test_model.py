"""Factor model: training laws, persistence round trip and scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recflow.operators import factor_model as fm
from recflow.operators import scoring
from recflow.operators.split import split_bucket, split_interactions
from recflow.sources.workspace import fresh_dir


@pytest.fixture(scope="module")
def planted(spark):
    # Two made-up user groups watching disjoint movie sets.
    rows = []
    for u in range(1, 21):
        movies = range(100, 110) if u <= 10 else range(200, 210)
        for m in movies:
            if (u + m) % 3:
                rows.append((u, m, float(1 + (u * m) % 4)))
    return spark.createDataFrame(rows, "user_id int, movie_id int, watch_count float")


def test_fit_is_repeatable_and_recovers_groups(spark, planted):
    a = fm.fit(planted, user_blocks=2, item_blocks=2)
    b = fm.fit(planted, user_blocks=2, item_blocks=2)
    fa = {(r.side, r.id): r.features for r in fm.factors(a).collect()}
    fb = {(r.side, r.id): r.features for r in fm.factors(b).collect()}
    assert fa == fb
    assert all(len(v) == 10 and np.all(np.isfinite(v)) for v in fa.values())
    recs = a.recommendForAllUsers(3).collect()
    for r in recs:
        group = range(100, 110) if r.user_id <= 10 else range(200, 210)
        assert all(x.movie_id in group for x in r.recommendations)
    users = {i: np.asarray(v) for (s, i), v in fa.items() if s == "user"}
    items = {i: np.asarray(v) for (s, i), v in fa.items() if s == "item"}
    seen = {(r.user_id, r.movie_id) for r in planted.collect()}
    obs = [users[u] @ items[m] for u, m in seen]
    unobs = [users[u] @ items[m] for u in users for m in items if (u, m) not in seen]
    assert np.mean(obs) > np.mean(unobs)


def test_empty_matrix_is_an_error(spark, planted):
    with pytest.raises(ValueError):
        fm.fit(planted.where("false"))


def test_save_load_round_trip(spark):
    uf = spark.createDataFrame([(1, [0.5] * 10), (2, [0.0] * 10)], "id bigint, features array<float>")
    itf = spark.createDataFrame([(7, [0.25, -1.5] + [0.0078125] * 8)], "id bigint, features array<float>")
    path = fresh_dir(spark, "model-test")
    fm.save_factors(uf, itf, path)
    fm.save_factors(uf, itf, path)
    model = fm.load(path, spark)
    got = sorted((r.side, r.id, tuple(r.features)) for r in fm.factors(model).collect())
    assert got == [("item", 7, tuple([0.25, -1.5] + [0.0078125] * 8)), ("user", 1, tuple([0.5] * 10)),
                   ("user", 2, tuple([0.0] * 10))]
    pairs = spark.createDataFrame([(1, 7, 1.0), (3, 7, 1.0)], "user_id int, movie_id int, watch_count float")
    pred = model.transform(pairs).collect()
    mine = scoring.score_pairs(pairs, uf, itf).collect()
    assert [(r.user_id, r.prediction) for r in pred] == [(r.user_id, r.prediction) for r in mine]
    other = fresh_dir(spark, "model-copy")
    fm.save(model, other)
    fm.save(model, other)
    assert fm.load(other, spark).rank == 10
    with pytest.raises(FileNotFoundError):
        fm.load(path + "-missing", spark)


def test_split_is_stable(spark):
    pairs = spark.createDataFrame([(u, m, 1.0) for u in range(1, 40) for m in range(1, 40)],
                                  "user_id int, movie_id int, watch_count float")
    a = {(r.user_id, r.movie_id): r.split for r in split_interactions(pairs).collect()}
    b = {(r.user_id, r.movie_id): r.split for r in split_interactions(pairs.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25
    import hashlib
    h = int(hashlib.md5(b"42:1:2").hexdigest()[:8], 16) % 100
    assert pairs.where("user_id = 1 and movie_id = 2").select(split_bucket()).first()[0] == h


def test_rmse_report_empty_test(spark):
    split = spark.createDataFrame([(1, 2, 1.0, "train")], "user_id int, movie_id int, watch_count float, split string")
    uf = spark.createDataFrame([(1, [1.0] * 10)], "id bigint, features array<float>")
    r = scoring.rmse_report(split, uf, uf).first()
    assert (r.test_pairs, r.scored_pairs, r.rmse) == (0, 0, None)


def test_model_roundtrip_on_tables(spark):
    import os
    from recflow.plans import training
    from tests.conftest import data_root
    d = os.path.join(data_root(), "odd")
    got = sorted((r.side, r.id, tuple(r.features)) for r in training.model_roundtrip(spark, d).collect())
    want = sorted([("user", r.id, tuple(r.features)) for r in spark.read.parquet(f"{d}/user_factors.parquet").collect()]
                  + [("item", r.id, tuple(r.features)) for r in spark.read.parquet(f"{d}/item_factors.parquet").collect()])
    assert got == want


def test_training_job_counts_and_factor_ids(spark):
    import os
    from recflow.plans import reports, training
    from tests.conftest import data_root
    d = os.path.join(data_root(), "sf0.001")
    rep = training.train_model(spark, d).first()
    split = training.split_interactions(spark, d)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert rep.pairs == reports.watch_counts(spark, d).count()
    assert (rep.clean_pairs, rep.train_pairs, rep.test_pairs) == (sum(counts.values()), counts["train"], counts["test"])
    train = split.where("split = 'train'")
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    movies = {r.movie_id for r in train.select("movie_id").distinct().collect()}
    test = split.where("split = 'test'").collect()
    assert rep.scored_pairs == sum(1 for r in test if r.user_id in users and r.movie_id in movies)
    assert rep.rmse is None or rep.rmse >= 0
    factors = training.als_factors(spark, d).collect()
    assert {r.id for r in factors if r.side == "user"} == users
    assert {r.id for r in factors if r.side == "item"} == movies


def test_random_split_option_partitions_the_pairs(spark):
    pairs = spark.createDataFrame([(u, m, 1.0) for u in range(1, 30) for m in range(1, 30)],
                                  "user_id int, movie_id int, watch_count float")
    out = split_interactions(pairs, method="random", seed=5).collect()
    assert len(out) == 29 * 29 and len({(r.user_id, r.movie_id) for r in out}) == 29 * 29
    assert 0.1 < sum(r.split == "test" for r in out) / len(out) < 0.3
    with pytest.raises(ValueError):
        split_interactions(pairs, method="other")
