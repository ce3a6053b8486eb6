"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

MARKET_TABLES = [
    "subscription_plans", "nurseries", "nursery_inventory", "quotations", "quotation_items",
    "nursery_orders", "order_items", "market_ads", "market_ad_views", "driver_pings",
    "user_subscriptions", "payments", "quotation_logs", "users", "dispatches", "quotation_requests",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in MARKET_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, tol_digits):
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, tol_digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, tol_digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, tol_digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, tol_digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str, float_digits: int = 6):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, root)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = Counter(tuple(_norm(v, float_digits) for v in r) for r in srows)
    b = Counter(tuple(_norm(v, float_digits) for v in r) for r in drows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, f"{len(srows)} vs {len(drows)} rows; only in spark {only_spark}; only in duckdb {only_duck}"
    return len(srows)
