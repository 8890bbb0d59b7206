"""Helpers shared by the tests: DuckDB over the same Parquet tables and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLE_NAMES = ("customers", "shop_orders", "order_items", "order_payments", "order_reviews",
               "products", "sellers", "category_names")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalised(rows, digits: int = 12) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def diff_rows(spark_rows, duck_rows, digits: int = 12, limit: int = 5) -> list[str]:
    """Differences between two row multisets, compared without order."""
    a, b = normalised(spark_rows, digits), normalised(duck_rows, digits)
    if a == b:
        return []
    out = [f"rows: spark {len(a)} vs duckdb {len(b)}"]
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    out += [f"spark only: {r}" for r in only_a] + [f"duckdb only: {r}" for r in only_b]
    return out
