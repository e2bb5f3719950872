"""Comparing a job's DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame's rows equal the SQL's rows (as a multiset unless ``ordered``)."""
    cols, expected = duck_rows(folder, sql)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert g == e
        return
    g, e = normalise(got), normalise(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; only in result: {sorted(gs - es, key=repr)[:5]}; "
            f"only expected: {sorted(es - gs, key=repr)[:5]}")
