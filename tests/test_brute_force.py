"""Jobs without SQL, checked against plain Python over the odd tables' messages."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from recflow.plans import reports
from tests.conftest import data_root

TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
TIME_FIELD = {"movie-stream": "watch_time", "movie-likes": "liked_at", "movie-reviews": "reviewed_at"}


def _messages(folder):
    return pq.read_table(os.path.join(data_root(), folder, "messages.parquet")).to_pylist()


def _payload(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _clean(v):
    if not isinstance(v, str):
        return None
    t = v.strip(" ")
    return int(t) if 1 <= len(t) <= 10 and t.isascii() and t.isdigit() and int(t) <= 2147483647 else None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_event_quality_brute_force(spark, folder):
    want = {}
    for m in _messages(folder):
        t = m["topic"]
        w = want.setdefault(t, [0, t in TIME_FIELD, 0, 0, 0, 0])
        w[0] += 1
        p = _payload(m["value"])
        w[2] += p is None
        if t in TIME_FIELD:
            p = p or {}
            w[3] += _clean(_text(p.get("user_id"))) is None
            w[4] += _clean(_text(p.get("movie_id"))) is None
            tv = _text(p.get(TIME_FIELD[t]))
            w[5] += not (isinstance(tv, str) and TIME.fullmatch(tv))
    for w in want.values():
        if not w[1]:
            w[3] = w[4] = w[5] = None
    got = {r.topic: [r.messages, r.routed, r.unreadable, r.bad_user_id, r.bad_movie_id, r.bad_time]
           for r in reports.event_quality(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


def test_decode_envelope_brute_force(spark):
    want = sorted(((m["topic"], None if m["value"] is None else m["value"].decode("utf-8", errors="replace"))
                   for m in _messages("odd")), key=lambda r: (r[0], r[1] is None, r[1] or ""))
    got = sorted(((r.topic, r.value) for r in reports.decode_envelope(spark, os.path.join(data_root(), "odd")).collect()),
                 key=lambda r: (r[0], r[1] is None, r[1] or ""))
    assert got == want


def test_similar_users_all_brute_force(spark):
    import numpy as np
    from recflow.plans import serving
    rows = pq.read_table(os.path.join(data_root(), "odd", "user_factors.parquet")).to_pylist()
    nz = [(r["id"], np.asarray(r["features"], dtype=np.float64)) for r in rows if any(r["features"])]
    ids = np.array([i for i, _ in nz])
    unit = np.vstack([v / np.linalg.norm(v) for _, v in nz])
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    got = {}
    for r in serving.similar_users_all(spark, os.path.join(data_root(), "odd"), 5).collect():
        got.setdefault(r.user_id, []).append(r)
    assert set(got) == set(int(i) for i in ids)
    pos = {int(i): j for j, i in enumerate(ids)}
    for uid, lst in got.items():
        row = sims[pos[uid]]
        kth = np.sort(row)[::-1][4]
        assert len(lst) == 5
        for r in lst:
            assert abs(row[pos[r.similar_user_id]] - r.similarity) < 1e-9
            assert row[pos[r.similar_user_id]] >= kth - 1e-9
