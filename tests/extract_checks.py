"""Extract folders, DuckDB views over them and comparison of row bags."""

from __future__ import annotations

import decimal
import os

import duckdb


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd extracts."""
    return os.environ["TEST_DATA_DIR"]


def extract(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table file of ``folder``, named as the table."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_bag(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same rows."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == df.columns
    expected = bag(res.fetchall())
    got = bag(df.collect())
    assert len(got) == len(expected)
    assert got == expected
