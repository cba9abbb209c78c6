"""Compare a Spark result with the DuckDB answer of the same question."""

from __future__ import annotations

import functools
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

# The days that the test tables cover.
PERIOD = {"start": "2024-01-01", "end": "2026-06-30"}


def whole_period(report):
    """``report`` over all days of the test tables instead of the current month."""
    return functools.wraps(report)(functools.partial(report, **PERIOD))


TABLES = [
    "channels", "campaigns", "shop_sales", "campaign_daily", "customer_attribution",
    "promo_codes", "leads", "reports", "csv_uploads", "feed_payloads", "lead_posts",
    "change_requests",
]


def duckdb_rows(location: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, tol: float = 1e-6):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= tol * max(1.0, abs(u)), f"row {i} col {j}: {x} != {y}"
            else:
                assert u == v, f"row {i} col {j}: {x} != {y}"
