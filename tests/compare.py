"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from tidewater.operators.sql import reference_sql


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def assert_matches(df, folder: str, name: str, ordered: bool = False):
    """Assert the DataFrame equals the reference query ``name`` over ``folder``."""
    got = df.collect()
    want_raw = duckdb_fetch(folder, reference_sql(name))
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        w = [tuple(_norm(x) for x in r) for r in want_raw]
        assert g == w, _diff(g, w)
    else:
        g, w = rows(got), rows(want_raw)
        assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}\n" + _diff(g, w)
        assert g == w, _diff(g, w)


def duckdb_fetch(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _diff(g, w, n=8):
    gs, ws = set(g), set(w)
    only_g = [r for r in g if r not in ws][:n]
    only_w = [r for r in w if r not in gs][:n]
    return f"only in spark: {only_g}\nonly in reference: {only_w}"
