"""Compare a Spark DataFrame with rows produced by reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "query_log", "log_files", "exclusion_patterns", "replay_runs", "replay_results", "result_spool",
)


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df, sql: str, tables_dir: str):
    """Return (ok, message).  Columns must match by name and order; rows as
    multisets (floats to nine significant digits)."""
    cols, expected = duck_rows(sql, tables_dir)
    if list(df.columns) != cols:
        return False, f"columns differ: spark={df.columns} sql={cols}"
    got = normalise([tuple(r) for r in df.collect()])
    exp = normalise(expected)
    if got == exp:
        return True, f"{len(got)} rows"
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:3]
    only_e = [r for r in exp if r not in gs][:3]
    return False, f"spark {len(got)} rows, sql {len(exp)} rows; only spark: {only_g}; only sql: {only_e}"
