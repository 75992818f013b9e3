"""Helpers comparing a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = (
    "order_messages",
    "stored_orders",
    "order_files",
    "offset_log",
    "batch_commits",
    "start_offsets",
    "order_probes",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in records)


def diff(spark_df, con, sql: str, limit: int = 5):
    """(spark-only rows, sql-only rows) as Counters; both empty when equal."""
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    return got - want, want - got


def describe(extra, missing, limit: int = 5) -> str:
    return (
        f"{sum(extra.values())} extra rows, e.g. {list(extra)[:limit]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:limit]}"
    )
