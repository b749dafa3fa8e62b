"""Compare a Spark DataFrame with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["reg_changes", "src_branches", "notice_docs", "case_index", "sync_projects", "sync_tasks",
          "column_inventory", "sync_runs", "job_logs", "export_batches", "subscriptions", "deliveries",
          "dwd_rows"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, (dt.date, dt.time)):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _canon(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_canon(x) for x in v]
    return v


def _bag(rows):
    return sorted(json.dumps([_canon(x) for x in r], ensure_ascii=False, default=str, sort_keys=True) for r in rows)


def assert_same(df, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    spark_rows, sql_rows = _bag(df.collect()), _bag(rel.fetchall())
    assert len(spark_rows) == len(sql_rows)
    assert spark_rows == sql_rows
