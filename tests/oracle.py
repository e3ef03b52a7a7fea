"""Compare a Spark DataFrame with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("ledger", "uploads", "upload_lines", "holdout_scores", "orders", "customer")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "inf" if math.isinf(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, con, sql, columns=None, rel=1e-9):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    columns = [c for c in (columns or spark_df.columns) if c in names]
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\n spark: {g}\n sql:   {w}"
