"""Blocked top-k scoring against a brute-force ranking of every pair."""

import numpy as np
import pytest

from recflow.operators import recommend as rec
from recflow.operators import topk


def _factors(spark, rows):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in rows], "id bigint, features array<float>")


def _brute(users, items, k, key="user"):
    out = {}
    for uid, u in users:
        for iid, v in items:
            s = np.float32(np.dot(np.asarray(u, dtype=np.float64), np.asarray(v, dtype=np.float64)))
            a, b = (uid, iid) if key == "user" else (iid, uid)
            out.setdefault(a, []).append((-s, b))
    return {a: [(b, float(-s)) for s, b in sorted(c)[:k]] for a, c in out.items()}


@pytest.fixture(scope="module")
def fixture_factors():
    rng = np.random.default_rng(7)
    # Quantised values make many exact score ties; some vectors are all zero.
    users = [(i, np.round(rng.normal(size=4) * 4) / 4) for i in range(1, 60)]
    users += [(100, np.zeros(4)), (101, np.zeros(4))]
    items = [(j, np.round(rng.normal(size=4) * 2) / 2) for j in range(1, 40)]
    items += [(50, items[0][1]), (51, items[0][1])]
    return users, items


def _as_lists(rows, key, other, score):
    out = {}
    for r in sorted(rows, key=lambda r: (r[key], r["rank"])):
        out.setdefault(r[key], []).append((r[other], float(r[score])))
    return out


@pytest.mark.parametrize("max_side_rows", [1000, 7])
def test_users_top_k_matches_brute_force(spark, fixture_factors, max_side_rows, monkeypatch):
    users, items = fixture_factors
    monkeypatch.setattr(topk, "MAX_SIDE_ROWS", max_side_rows)
    uf, itf = _factors(spark, users), _factors(spark, items)
    res = topk.blocked_top_k(uf, "id", "features", itf, "id", "features", 5, max_side_rows=max_side_rows)
    got = _as_lists(res.collect(), "key_id", "match_id", "score")
    want = _brute(users, items, 5)
    assert got == want
    assert [m for m, _ in got[100]] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("max_side_rows", [1000, 9])
def test_item_audiences_match_brute_force(spark, fixture_factors, max_side_rows):
    users, items = fixture_factors
    uf, itf = _factors(spark, users).repartition(3), _factors(spark, items)
    res = topk.blocked_top_k(uf, "id", "features", itf, "id", "features", 4, by="side", max_side_rows=max_side_rows)
    got = _as_lists(res.collect(), "key_id", "match_id", "score")
    assert got == _brute(users, items, 4, key="item")


def test_k_above_candidates_returns_all(spark, fixture_factors):
    users, items = fixture_factors
    uf, itf = _factors(spark, users[:3]), _factors(spark, items[:2])
    res = rec.recommend_all_users(uf, itf, 10).collect()
    assert len(res) == 3 * 2


def test_similar_users_exact_cosine(spark, fixture_factors):
    users, _ = fixture_factors
    uf = _factors(spark, users).repartition(4)
    wanted = spark.createDataFrame([(1,), (1,), (100,), (999,)], "user_id bigint")
    got = rec.similar_users(wanted, uf, 6).collect()
    assert {r.user_id for r in got} == {1}
    nz = [(i, np.asarray(v)) for i, v in users if np.any(v)]
    me = dict(nz)[1]
    sims = sorted(((-float(np.dot(me, v) / (np.linalg.norm(me) * np.linalg.norm(v))), i) for i, v in nz if i != 1))
    want = [i for _, i in sims[:6]]
    ranked = [r.similar_user_id for r in sorted(got, key=lambda r: r.rank)]
    assert len(ranked) == 6 and 1 not in ranked and 100 not in ranked and 101 not in ranked
    sim_of = {i: -s for s, i in sims}
    assert all(abs(sim_of[r.similar_user_id] - r.similarity) < 1e-9 for r in got)
    assert [round(sim_of[i], 6) for i in ranked] == [round(sim_of[i], 6) for i in want]


def test_similar_users_all_is_exact(spark, fixture_factors):
    users, _ = fixture_factors
    uf = _factors(spark, users)
    got = rec.similar_users_all(uf, 3).collect()
    nz = [(i, np.asarray(v)) for i, v in users if np.any(v)]
    assert {r.user_id for r in got} == {i for i, _ in nz}
    for r in got:
        assert r.user_id != r.similar_user_id
    per = {}
    for r in got:
        per.setdefault(r.user_id, []).append(r.similar_user_id)
    assert all(len(v) == len(set(v)) == 3 for v in per.values())


def test_popularity_and_mean_affinity(spark, fixture_factors):
    users, items = fixture_factors
    uf, itf = _factors(spark, users), _factors(spark, items)
    aud = _brute(users, items, 10, key="item")
    pop = {r.movie_id: r.popularity_score for r in rec.popularity(uf, itf).collect()}
    assert pop == {i: aud[i][0][1] for i in aud}
    top = rec.popular_items(uf, itf, 5).collect()
    want = sorted(((-aud[i][0][1], i) for i in aud))[:5]
    assert [(r.rank, r.movie_id) for r in sorted(top, key=lambda r: r.rank)] == [(n + 1, i) for n, (_, i) in enumerate(want)]
    means = rec.item_mean_affinity(uf, itf, 10, 3).collect()
    mean_of = {i: np.mean([s for _, s in aud[i]]) for i in aud}
    assert [r.movie_id for r in sorted(means, key=lambda r: r.rank)] == [i for _, i in sorted((-m, i) for i, m in mean_of.items())[:3]]


def test_no_users_gives_zero_popularity(spark, fixture_factors):
    _, items = fixture_factors
    empty = spark.createDataFrame([], "id bigint, features array<float>")
    pop = rec.popularity(empty, _factors(spark, items[:3])).collect()
    assert sorted(r.popularity_score for r in pop) == [0.0, 0.0, 0.0]


def _exact_top(users, k):
    nz = [(i, np.asarray(v, dtype=np.float64)) for i, v in users if np.any(v)]
    ids = np.array([i for i, _ in nz])
    m = np.vstack([v / np.linalg.norm(v) for _, v in nz])
    s = m @ m.T
    np.fill_diagonal(s, -np.inf)
    out = {}
    for row, uid in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (-s[row, j], ids[j]))
        out[int(uid)] = (s[row], {int(ids[j]) for j in order[:k]}, s[row, order[k - 1]], ids)
    return out


def test_similar_users_all_switches_to_buckets(spark, fixture_factors):
    users, _ = fixture_factors
    uf = _factors(spark, users)
    got = rec.similar_users_all(uf, 3, tables=4, bucket_rows=16).collect()
    assert {r.user_id for r in got} <= {i for i, v in users if np.any(v)}
    assert all(r.user_id != r.similar_user_id for r in got)


def test_expand_ranks_ignores_empty_requests(spark):
    req = spark.createDataFrame([(1, 3), (2, 0), (3, -2), (4, 1)], "request_id bigint, top_n int")
    got = sorted((r.request_id, r.rank) for r in rec.expand_ranks(req).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (4, 1)]


def test_blocked_top_k_property(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=8, deadline=None)
    @given(st.integers(1, 30), st.integers(1, 25), st.integers(1, 8), st.integers(1, 40),
           st.sampled_from(["stream", "side"]), st.integers(0, 10_000))
    def check(n_users, n_items, k, max_side, by, seed):
        rng = np.random.default_rng(seed)
        users = [(i, np.round(rng.normal(size=3) * 2) / 2) for i in range(1, n_users + 1)]
        items = [(j, np.round(rng.normal(size=3) * 2) / 2) for j in range(1, n_items + 1)]
        res = topk.blocked_top_k(_factors(spark, users).repartition(2), "id", "features",
                                 _factors(spark, items), "id", "features", k, by=by, max_side_rows=max_side)
        got = _as_lists(res.collect(), "key_id", "match_id", "score")
        assert got == _brute(users, items, k, key="user" if by == "stream" else "item")

    check()


@pytest.mark.parametrize("by", ["stream", "side"])
def test_short_vectors_are_not_scored_once_the_best_are_known(monkeypatch, by):
    import pandas as pd
    from types import SimpleNamespace
    scored, plain = [], topk._score_block
    monkeypatch.setattr(topk, "_score_block", lambda a, b, metric: scored.append(len(a) * len(b)) or plain(a, b, metric))
    rng = np.random.default_rng(2)
    users, movies = (np.abs(rng.standard_normal((n, 4))) / np.arange(1, n + 1)[:, None] for n in (2000, 9000))
    kernel = topk._by_stream_kernel if by == "stream" else topk._by_side_kernel
    batch = pd.DataFrame({"id": np.arange(2000), "v": list(users)})
    found = pd.concat(kernel(SimpleNamespace(value=(np.arange(9000), movies)), 3, "exact dot", False, "id", "v")(iter([batch])))
    scores = plain(users, movies, "exact dot") if by == "stream" else plain(movies, users, "exact dot")
    assert (found.sort_values(["key_id", "rank"])["match_id"].to_numpy().reshape(-1, 3) == np.argsort(-scores, axis=1, kind="stable")[:, :3]).all()
    assert sum(scored) < 2000 * 9000 / 2


def test_full_lists_sort_only_what_enters(monkeypatch):
    random, sorted_cells, general = np.random.default_rng(5), [], topk._top_k_general
    monkeypatch.setattr(topk, "_top_k_general", lambda scores, *rest: sorted_cells.append(scores.size) or general(scores, *rest))
    scores, ids = random.integers(0, 300, (40, 6000)).astype(np.float32), random.permutation(6000)
    scores[:, 17::40] = -np.inf
    best = topk._Best(40, 7, "dot")
    for first in range(0, 6000, 500):
        best.add(np.arange(40), scores[:, first:first + 500], ids[first:first + 500])
    r, c, _ = general(scores, np.broadcast_to(ids, scores.shape), 7)
    assert (best.ids == ids[c].reshape(40, 7)).all() and (best.scores == scores[r, c].reshape(40, 7)).all()
    assert len(sorted_cells) == 1
