"""Bag comparison of a Spark result with DuckDB running a SQL statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("teams", "players", "games", "stat_lines", "api_pages")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_df, con, sql: str) -> None:
    got = bag(spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    only_got = list((got - want).items())[:5]
    only_want = list((want - got).items())[:5]
    assert got == want, f"only in Spark: {only_got}\nonly in SQL: {only_want}"
