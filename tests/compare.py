"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_rows(data_dir: str, sql: str, tables) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return ("f", round(v, 4))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, rel=1e-5, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    if isinstance(a, bytearray) or isinstance(b, bytearray):
        return bytes(a) == bytes(b)
    return a == b


def assert_same(spark_rows, duck_rows_, columns=None):
    s = sorted([tuple(r) for r in spark_rows], key=lambda r: _key(tuple(_norm(x) for x in r)))
    d = sorted([tuple(r) for r in duck_rows_], key=lambda r: _key(tuple(_norm(x) for x in r)))
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    for a, b in zip(s, d):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}\n columns {columns}"
