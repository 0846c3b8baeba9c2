"""Jobs of the team-game report over the landed tables.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame; jobs that must leave files behind write them under a
fresh folder in the cluster's shared folder (see ``outputs``).
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.sql_text import int_sql
from courtside.operators.games import DEFAULT_TEAMS, TeamSelection, both_sides, filter_teams, flatten_games, select_games, team_games
from courtside.operators.report import GAME_REPORT_SQL, REPORT_COLUMNS, REPORT_TAIL_SQL, merge_report
from courtside.operators.stats import (
    K,
    box_score,
    flatten_stats,
    metric_leaders,
    rank_players,
    select_stats,
    team_totals,
)
from courtside.plans.outputs import materialize, run_dir
from courtside.sources.files import REPORT, preview, read_csv, write_csv
from courtside.sources.tables import Tables

log = logging.getLogger(__name__)


def show_preview(name: str, df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows in the order of all columns."""
    log.info("preview of %s", name)
    preview(df, n).show(n, truncate=False)


def flatten_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_games(Tables(spark, tables_dir).games)


def flatten_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_stats(Tables(spark, tables_dir).stat_lines)


def team_games_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    return team_games(flatten_games(Tables(spark, tables_dir).games), teams)


def team_totals_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    return team_totals(flatten_stats(Tables(spark, tables_dir).stat_lines), teams)


def rank_players_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    return rank_players(flatten_stats(Tables(spark, tables_dir).stat_lines), teams)


def metric_leaders_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    return metric_leaders(rank_players(flatten_stats(Tables(spark, tables_dir).stat_lines), teams))


def box_score_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    return box_score(flatten_stats(Tables(spark, tables_dir).stat_lines), teams)


def select_games_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS,
                     seasons: tuple[int, ...] = (2023,)) -> DataFrame:
    return select_games(Tables(spark, tables_dir).games, teams, seasons)


def select_stats_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS,
                     seasons: tuple[int, ...] = (2023,)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return select_stats(t.stat_lines, select_games(t.games, teams, seasons))


def build_report(spark: SparkSession, games: DataFrame, lines: DataFrame, out_dir: str,
                 teams: TeamSelection = DEFAULT_TEAMS, show: bool = True) -> DataFrame:
    """Report from flat games and lines: box scores and the report are stored
    as Parquet under ``out_dir`` (so previews and the CSV copy read them
    instead of recomputing), and the report is written as one ``;``-separated
    CSV file with a header in ``out_dir/csv``. Earlier output is never
    replaced: ``out_dir`` must not hold any."""
    games_by_team = team_games(games, teams)
    box = materialize(box_score(lines, teams), os.path.join(out_dir, "box_score"))
    report = materialize(merge_report(games_by_team, box), os.path.join(out_dir, "report"))
    write_csv(report, os.path.join(out_dir, "csv"))
    if show:
        show_preview("team games", games_by_team)
        show_preview("box score", box)
        show_preview("report", report)
    return report


def game_report_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS,
                    out_dir: str | None = None, show: bool = True) -> DataFrame:
    """The flagship report over the landed games and stat lines."""
    t = Tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "game_report")
    return build_report(spark, flatten_games(t.games), flatten_stats(t.stat_lines), out, teams, show)


def report_preview_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    """The report's first 20 rows in the order of all its columns."""
    t = Tables(spark, tables_dir)
    report = merge_report(
        team_games(flatten_games(t.games), teams), box_score(flatten_stats(t.stat_lines), teams)
    )
    return preview(report, 20)


def report_read_back_job(spark: SparkSession, tables_dir: str, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    """Write the report as CSV, then read the file back with the report's
    schema: proves the file holds the report."""
    out = run_dir(spark, "report_read_back")
    game_report_job(spark, tables_dir, teams, out_dir=out, show=False)
    return read_csv(spark, os.path.join(out, "csv"), REPORT)


def box_score_csv_by_season_job(spark: SparkSession, tables_dir: str, teams: TeamSelection | None = None,
                                seasons: Iterable[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """The report for any teams and seasons (all, if not given), as one
    ``;``-separated CSV file with a header per season, in ``csv/year=YEAR`` folders
    of the new folder ``out_dir``; returns the report.

    Games without a season are a season of their own.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or run_dir(spark, "box_score_csv_by_season")
    chosen = t.teams.select(F.col("id").alias("team_id")) if teams is None else teams
    games = t.games if seasons is None else t.games.filter(F.col("season").isin([int(s) for s in seasons]))
    sides = filter_teams(both_sides(flatten_games(games, "season"), "season"), chosen).distinct()
    box = box_score(flatten_stats(t.stat_lines), chosen)
    report = materialize(sides.join(box, K).select("season", *REPORT_COLUMNS), os.path.join(out, "report"))
    by_season = report.withColumn("year", F.col("season")).repartition("year")  # one task, so one file, for each season
    by_season.write.mode("errorifexists").partitionBy("year").option("header", True).option("sep", ";").csv(os.path.join(out, "csv"))
    return report


def _read_back(c: str) -> str:
    # A text value comes back from the CSV with outer spaces trimmed, and an
    # empty text comes back as NULL.
    return f"NULLIF(trim({c}, ' '), '') AS {c}"


REPORT_READ_BACK_SQL = (
    "SELECT game_id, team_id, " + _read_back("team_name")
    + ", pts_tot, pts_reb, pts_ast, pts_blk, "
    + ", ".join(_read_back(f"best_at_{m}") for m in ("pts", "reb", "ast", "blk"))
    + f" FROM ({GAME_REPORT_SQL}) r"
)

# The report of all teams and seasons in DuckDB SQL.
BOX_SCORE_CSV_BY_SEASON_SQL = f"""
WITH sides AS (
  SELECT season, id AS game_id, {int_sql('home_team.id')} AS team_id, home_team.full_name AS team_name, home_team_score AS score FROM games
  UNION SELECT season, id, {int_sql('visitor_team.id')}, visitor_team.full_name, visitor_team_score FROM games),
team_games AS (SELECT * FROM sides WHERE team_id IN (SELECT id FROM teams)),
lines AS (
  SELECT game.id AS game_id, team.id AS team_id, player.id AS player_id,
         player.last_name AS player_last_name, player.first_name AS player_first_name, pts, reb, ast, blk
  FROM stat_lines WHERE team.id IN (SELECT id FROM teams)),
""" + REPORT_TAIL_SQL.format(name="concat_ws(' ', player_first_name, player_last_name)").replace("SELECT game_id, team_id, team_name,", "SELECT season, game_id, team_id, team_name,")
