"""Single operators of the report pipeline run over the landed tables, for
checking each step on its own."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import display_name_strict
from courtside.operators.games import (
    DEFAULT_TEAMS,
    FLATTEN_GAMES_SQL,
    distinct_rows,
    filter_teams,
    flatten_games,
    side_view,
    team_games,
)
from courtside.operators.report import merge_report
from courtside.operators.stats import (
    METRIC_LEADERS_SQL,
    box_score,
    flatten_stats,
    join_leaders,
    metric_leaders,
    rank_players,
    team_totals,
)
from courtside.plans.outputs import run_dir
from courtside.sources import pages as P
from courtside.sources.files import read_games, read_stats, write_json
from courtside.sources.tables import Tables


def read_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every game row as JSON Lines, read it back with the fixed game
    record schema and flatten it."""
    out = os.path.join(run_dir(spark, "read_games"), "games")
    write_json(Tables(spark, tables_dir).games, out)
    return flatten_games(read_games(spark, out))


def read_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every stat line as JSON Lines, read it back with the fixed stat
    record schema and flatten it."""
    out = os.path.join(run_dir(spark, "read_stats"), "stats")
    write_json(Tables(spark, tables_dir).stat_lines, out)
    return flatten_stats(read_stats(spark, out))


def filter_teams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat stat lines of the selected teams."""
    return filter_teams(flatten_stats(Tables(spark, tables_dir).stat_lines), DEFAULT_TEAMS)


def side_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home side of every game row as (game, team, name, score)."""
    return side_view(flatten_games(Tables(spark, tables_dir).games), "home")


def distinct_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flat game rows."""
    return distinct_rows(flatten_games(Tables(spark, tables_dir).games))


def join_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box score in its four-join form: totals joined with each
    metric's leaders."""
    lines = flatten_stats(Tables(spark, tables_dir).stat_lines)
    return join_leaders(team_totals(lines), metric_leaders(rank_players(lines)))


def merge_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team games joined with box scores into the report, without files."""
    t = Tables(spark, tables_dir)
    return merge_report(team_games(flatten_games(t.games)), box_score(flatten_stats(t.stat_lines)))


def display_name_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric leaders named strictly: NULL when a name part is NULL."""
    ranked = rank_players(flatten_stats(Tables(spark, tables_dir).stat_lines))
    return metric_leaders(ranked, name=display_name_strict)


def unpack_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every valid page, whatever the endpoint, with its
    page's fetch id and request and the record's id."""
    recs = P.unpack_pages(Tables(spark, tables_dir).api_pages, P.ANY_RECORD)
    return recs.select("fetch_id", "request", F.col("r.id").alias("record_id"))


FILTER_TEAMS_SQL = """
SELECT CAST(id AS BIGINT) AS stat_id, game.id AS game_id, team.id AS team_id, player.id AS player_id,
       player.last_name AS player_last_name, player.first_name AS player_first_name, pts, reb, ast, blk
FROM stat_lines WHERE team.id IN (1, 14, 17, 24)
"""

SIDE_VIEW_SQL = """
SELECT CAST(id AS BIGINT) AS game_id,
       CASE WHEN regexp_full_match(trim(home_team.id, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(home_team.id, ' ') AS INTEGER) END AS team_id,
       home_team.full_name AS team_name, home_team_score AS team_score
FROM games
"""

DISPLAY_NAME_STRICT_SQL = METRIC_LEADERS_SQL.replace(
    "concat_ws(' ', player_first_name, player_last_name)", "player_first_name || ' ' || player_last_name"
)

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM (" + FLATTEN_GAMES_SQL + ")"
