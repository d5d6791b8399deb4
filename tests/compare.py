"""Order-free comparison of query results with a numeric tolerance."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("branches", "products", "ingredients", "pos_orders", "order_items", "inventory",
                 "distributors", "materials", "sales_orders", "sales_items", "inventory_movements",
                 "ecommerce_orders", "gl_postings", "customers", "customer", "nation", "region", "orders")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(got, want, rel=1e-9):
    g, w = normalize(got), normalize(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        assert len(rg) == len(rw)
        for j, (a, b) in enumerate(zip(rg, rw)):
            assert same_value(a, b, rel), f"row {i} col {j}: {a!r} != {b!r}\n got {rg}\nwant {rw}"
