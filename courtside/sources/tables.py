"""The landed tables, read as Parquet with fixed, all-nullable schemas.

Fixed schemas skip inference and make a drifted file fail loudly instead of
silently changing types. Catalyst still prunes the read to the columns a
query touches and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S, _I, _L, _D, _B, _T = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), TimestampType()

_TEAM_REF = _struct(("id", _S), ("abbreviation", _S), ("full_name", _S))

GAMES = _struct(
    ("id", _L), ("date", _S), ("season", _I), ("status", _S), ("period", _I),
    ("time", _S), ("postseason", _B), ("home_team", _TEAM_REF), ("home_team_score", _S),
    ("visitor_team", _TEAM_REF), ("visitor_team_score", _S), ("updated_at", _T),
)

STAT_METRICS = (
    "pts", "reb", "ast", "stl", "blk", "turnover", "pf",
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb",
)

STAT_LINES = _struct(
    ("id", _L),
    ("game", _struct(("id", _L), ("date", _S), ("season", _I))),
    ("team", _struct(("id", _I), ("abbreviation", _S))),
    ("player", _struct(("id", _L), ("first_name", _S), ("last_name", _S), ("position", _S))),
    ("min", _S),
    *[(m, _I) for m in STAT_METRICS],
    ("fg_pct", _D), ("fg3_pct", _D), ("ft_pct", _D),
    ("updated_at", _T),
)

TEAMS = _struct(
    ("id", _I), ("abbreviation", _S), ("city", _S), ("conference", _S),
    ("division", _S), ("full_name", _S), ("name", _S),
)

PLAYERS = _struct(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("position", _S), ("height", _S),
    ("weight", _S), ("jersey_number", _S), ("college", _S), ("country", _S),
    ("draft_year", _I), ("draft_round", _I), ("draft_number", _I), ("team_id", _I),
)

API_PAGES = _struct(
    ("fetch_id", _L), ("crawl_id", _L), ("request", _S), ("cursor", _S),
    ("http_status", _I), ("body", _S), ("fetched_at", _T),
)

SCHEMAS: dict[str, StructType] = {
    "games": GAMES,
    "stat_lines": STAT_LINES,
    "teams": TEAMS,
    "players": PLAYERS,
    "api_pages": API_PAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
