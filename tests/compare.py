"""Helpers that compare a Spark result with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "crm_sales_changes",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is not None, str(type(x)), x if x is not None else 0) for x in row)


def bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when both bags are equal, else a short description of the difference."""
    a, b = bag(spark_rows), bag(duck_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows spark={len(a)} duckdb={len(b)}; only spark: {only_a}; only duckdb: {only_b}"
