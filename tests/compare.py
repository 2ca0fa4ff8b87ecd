"""Row-set comparison of a Spark result with a DuckDB result, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("catalog_lines", "model_checkpoints", "train_runs")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.8g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in got]


def diff(spark_df, tables_dir: str, sql: str) -> tuple[Counter, Counter]:
    cols = spark_df.columns
    a = rows_of([tuple(r) for r in spark_df.collect()])
    b = rows_of(duckdb_rows(tables_dir, sql, cols))
    return a - b, b - a
