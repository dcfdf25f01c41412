"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "ais_reports",
    "country_sheet",
    "prior_countries",
    "prior_dictionaries",
    "prior_vessels",
    "prior_tracks",
]


def canonical(value):
    """A hashable, engine-neutral form of a result value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else repr(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
