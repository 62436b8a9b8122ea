"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "plans",
    "products",
    "customers",
    "subscriptions",
    "subscription_history",
    "billing_transactions",
    "transaction_items",
    "support_tickets",
    "product_usage",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(source_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _canon(v):
    if v is None:
        return "∅"
    if isinstance(v, float):
        if math.isnan(v):
            return "∅"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.9g}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return f"{float(v):.9g}" if abs(v) > 2**53 else str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_canon(x) for x in v) + "]"
    return str(v)


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_canon(v) for v in r) for r in res.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{sum((expected - got).values())} expected rows missing, "
            f"{sum((got - expected).values())} unexpected rows\nmissing {missing}\nextra {extra}"
        )
