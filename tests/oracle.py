"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row, key_idx):
    return tuple((0, "") if row[i] is None else (1, str(row[i])) for i in key_idx)


def assert_same(df, data_dir: str, sql: str, key: list[str] | None = None,
                rel: float = 1e-6, abs_: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the DuckDB result (order-insensitive)."""
    spark_cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = duck(data_dir, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    key_idx = [spark_cols.index(k) for k in key] if key else list(range(len(spark_cols)))
    got.sort(key=lambda r: _sort_key(r, key_idx))
    want.sort(key=lambda r: _sort_key(r, key_idx))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"
    return len(got)
