"""Run a query on Spark and its reference SQL on DuckDB over the same tables, and compare."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "copurchase", "plans", "sql")

TABLES = ["invoice_lines", "shop_lines", "scan_log", "carts", "product_catalog", "planted_pairs"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql_name: str):
    with open(os.path.join(SQL_DIR, sql_name + ".sql")) as f:
        sql = f.read()
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        if os.path.exists(path):
            con.sql(f"create view {t} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, data_dir: str, sql_name: str):
    """Return (ok, message) comparing a Spark DataFrame with the SQL's rows."""
    cols, expected = duckdb_rows(data_dir, sql_name)
    if list(df.columns) != list(cols):
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    got = normalize(df.collect())
    exp = normalize(expected)
    if got == exp:
        return True, f"{len(got)} rows match"
    got_counts, exp_counts = Counter(got), Counter(exp)
    extra = list((got_counts - exp_counts).elements())[:3]
    missing = list((exp_counts - got_counts).elements())[:3]
    return False, f"{len(got)} vs {len(exp)} rows; spark-only {extra}; sql-only {missing}"
