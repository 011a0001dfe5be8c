"""Run reference SQL in DuckDB over the Parquet tables and compare rows with Spark."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(con, name: str, pdf) -> None:
    con.register(name, pdf)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = normalise(res.fetchall())
    got = normalise(tuple(r) for r in df.collect())
    assert df.columns == cols
    assert len(got) == len(want)
    assert got == want
