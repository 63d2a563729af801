"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("cube_lines", "cube_files", "dataset_specs", "geo_units", "time_periods")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], digits) for c in columns))
    return sorted(out, key=repr)


def assert_same(df, folder, sql, digits=6):
    columns = df.columns
    got = rows_of_spark(df, columns, digits)
    want = rows_of_duck(duck(folder), sql, columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
