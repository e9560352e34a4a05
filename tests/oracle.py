"""Compare a Spark result with a SQL statement run by DuckDB over the same raw tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_matches(df, root: str, sql: str, digits: int = 9) -> None:
    """The Spark DataFrame and the SQL give the same bag of rows in the same column order."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
