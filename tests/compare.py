"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

RAW_TABLES = (
    "raw_stores",
    "raw_employees",
    "raw_products",
    "raw_customers",
    "raw_transactions",
    "raw_discounts",
    "exchange_rates",
    "inventory_snapshots",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(expected_rows, actual_rows, limit: int = 5) -> str:
    e, a = normalize(expected_rows), normalize(actual_rows)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"missing {sum((e - a).values())} e.g. {missing}; unexpected {sum((a - e).values())} e.g. {extra}"
