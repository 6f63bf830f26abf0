"""Compare a Spark result with reference SQL run on DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


def duckdb_rows(root: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_matches(df, root: str, sql: str, tol: float = 1e-6):
    got = _sorted(df.collect())
    want = _sorted(duckdb_rows(root, sql, df.columns))
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"{g} != {w}"
