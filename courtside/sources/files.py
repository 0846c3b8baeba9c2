"""JSON and CSV files: landing selected records and writing the report.

JSON is landed as JSON Lines, one record per line, so later reads split the
file across tasks. The report CSV uses ``;`` with a header line; Spark's CSV
writer quotes values that contain the separator and escapes quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_S, _I, _L = StringType(), IntegerType(), LongType()


def _side(name: str) -> StructField:
    return StructField(
        name, StructType([StructField("id", _S, True), StructField("full_name", _S, True)]), True
    )


# Narrow read schema of landed game records: the nested teams keep their id as
# text, and scores stay text, as the API's game records are read for the report.
GAME_RECORD = StructType([
    StructField("id", _L, True),
    StructField("season", _I, True),
    _side("home_team"),
    StructField("home_team_score", _S, True),
    _side("visitor_team"),
    StructField("visitor_team_score", _S, True),
])

# Narrow read schema of landed stat-line records.
STAT_RECORD = StructType([
    StructField("id", _L, True),
    StructField("game", StructType([StructField("id", _L, True)]), True),
    StructField("team", StructType([StructField("id", _I, True)]), True),
    StructField("player", StructType([
        StructField("id", _L, True),
        StructField("last_name", _S, True),
        StructField("first_name", _S, True),
    ]), True),
    StructField("pts", _I, True),
    StructField("reb", _I, True),
    StructField("ast", _I, True),
    StructField("blk", _I, True),
])

# The report's columns and types, also the CSV header in this order.
REPORT = StructType([
    StructField("game_id", _L, True),
    StructField("team_id", _I, True),
    StructField("team_name", _S, True),
    StructField("pts_tot", _L, True),
    StructField("pts_reb", _L, True),
    StructField("pts_ast", _L, True),
    StructField("pts_blk", _L, True),
    StructField("best_at_pts", _S, True),
    StructField("best_at_reb", _S, True),
    StructField("best_at_ast", _S, True),
    StructField("best_at_blk", _S, True),
])


def read_json(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Schema-on-read JSON: undeclared fields drop, missing ones are NULL, and
    mistyped values become NULL instead of failing the job.

    A file holding one top-level array gives one row per element. Set
    ``multi_line`` for pretty-printed files (they cannot be split).
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .json(path)
    )


def read_games(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Landed game records with nested home and visitor teams."""
    return read_json(spark, path, GAME_RECORD, multi_line)


def read_stats(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Landed stat-line records with nested game, team and player."""
    return read_json(spark, path, STAT_RECORD, multi_line)


def write_json(df: DataFrame, path: str) -> None:
    """Land records as JSON Lines to a new folder."""
    df.write.mode("errorifexists").json(path)


def write_csv(df: DataFrame, path: str, sep: str = ";", single_file: bool = True) -> None:
    """Write with a header line to a new folder.

    ``single_file`` funnels the rows into one part file through a final
    one-partition exchange, so everything upstream still runs in parallel;
    turn it off for large outputs.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ";") -> DataFrame:
    """Read a headed CSV back; with a schema the column types are fixed,
    otherwise they are inferred in an extra pass."""
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in the order of all columns, NULLs first.

    A checkable stand-in for ``show()``: ``orderBy`` plus ``limit`` plans as
    a per-partition top-n, never a global sort.
    """
    return df.orderBy(*[df[c].asc_nulls_first() for c in df.columns]).limit(n)
