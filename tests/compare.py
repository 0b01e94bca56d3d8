"""Comparing a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = (
    "rocket_feed", "core_feed", "launchpad_feed", "landpad_feed", "payload_feed", "mission_feed",
    "launch_feed", "launch_changes", "core_flight_changes", "payload_requests", "removals",
)


def duck(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 3))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 8) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    if spark_rows == duck_rows:
        return ""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return (
        f"spark={len(spark_rows)} duck={len(duck_rows)}\n only in spark: {only_spark}\n only in duckdb: {only_duck}"
    )
