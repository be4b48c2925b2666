"""Compare a Spark result with a DuckDB restatement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalised(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str, digits: int = 6):
    """Both results hold the same multiset of rows, in the same column order."""
    got = normalised(spark_rows(df), digits)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = normalised(cur.fetchall(), digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in want_cols], (df.columns, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
