"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("topup_log", "landing_lines", "consumer_offsets", "stream_commits", "province_codes", "kpi_store")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.quantize(decimal.Decimal("0.01")) if v.as_tuple().exponent < 0 else v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", f"{v:.9g}")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.astimezone(dt.timezone.utc).isoformat())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, show: int = 5) -> str:
    """Empty when equal as multisets of rows; otherwise a short report."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got == want:
        return ""
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return (
        f"spark rows={sum(got.values())} sql rows={sum(want.values())}\n"
        f"only in spark: {extra}\nonly in sql: {missing}"
    )
