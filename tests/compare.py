"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ["bill_sources", "layout_labels", "wb_bill_lines", "ts_bill_lines", "ddd_bill_lines",
          "jyd_bill_lines", "ledger_lines", "sheet_cells"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, con, sql, ordered: bool = False, check_names: bool = True):
    cols, expected = duck_rows(con, sql)
    if check_names:
        assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    if ordered:
        for i, (a, b) in enumerate(zip(got, expected)):
            assert a == b, f"row {i} differs:\n spark {a}\n sql   {b}"
    else:
        g = sorted(got, key=_key)
        e = sorted(expected, key=_key)
        for a, b in zip(g, e):
            assert a == b, f"rows differ:\n spark {a}\n sql   {b}"
