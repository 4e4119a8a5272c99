"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), digits) for x in v.toArray())
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _sorted(rows, digits):
    """Rows at full precision, ordered by their values rounded to ``digits``."""
    return [full for _, full in sorted(((sort_key(norm(r, digits)), norm(r, 15)) for r in rows),
                                       key=lambda p: p[0])]


def spark_rows(df, digits=6):
    cols = df.columns
    return cols, _sorted([tuple(r[c] for c in cols) for r in df.collect()], digits)


def duck_rows(con, sql, cols, digits=6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return _sorted([tuple(r[i] for i in idx) for r in cur.fetchall()], digits)


def close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(df, tables_dir, sql, digits=6):
    """Same rows up to float tolerance; rows are sorted on values rounded to ``digits``."""
    cols, got = spark_rows(df, digits)
    want = duck_rows(duck(tables_dir), sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w), f"first difference:\n spark  {g}\n duckdb {w}"
