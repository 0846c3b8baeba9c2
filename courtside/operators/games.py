"""Game records: flattening, team selection and the per-team view of a game."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import game_date, int_text
from courtside.operators.versions import latest_versions

# The four teams the team-game report follows unless told otherwise.
DEFAULT_TEAMS = (1, 14, 17, 24)

TeamSelection = Iterable[int] | DataFrame


def filter_teams(df: DataFrame, teams: TeamSelection, column: str = "team_id") -> DataFrame:
    """Rows whose ``column`` is one of ``teams``; NULL ids never match.

    A literal list becomes an ``IN`` predicate that Parquet scans can push
    down. A DataFrame of ``team_id``s (for ids resolved from data) becomes a
    semi join, which Spark broadcasts when it finds the list small.
    """
    if isinstance(teams, DataFrame):
        ids = teams.select(F.col("team_id").alias("_team")).distinct()
        return df.join(ids, F.col(column) == F.col("_team"), "left_semi")
    return df.filter(F.col(column).isin([int(t) for t in teams]))


def flatten_games(raw: DataFrame, *keep: str) -> DataFrame:
    """Lift the nested home and visitor fields into flat columns; further columns to ``keep`` come first.

    Team ids are their text read as integers after trimming spaces (other
    text gives NULL); names and scores stay exactly as stored.
    """
    return raw.select(
        *keep,
        F.col("id").cast("bigint").alias("game_id"),
        int_text("home_team.id").alias("home_team_id"),
        F.col("home_team.full_name").alias("home_team_name"),
        F.col("home_team_score").cast("string").alias("home_team_score"),
        int_text("visitor_team.id").alias("visitor_team_id"),
        F.col("visitor_team.full_name").alias("visitor_team_name"),
        F.col("visitor_team_score").cast("string").alias("visitor_team_score"),
    )


def side_view(games: DataFrame, side: str) -> DataFrame:
    """The ``home`` or ``visitor`` side of flat games as (game, team, name, score)."""
    return games.select(
        "game_id",
        F.col(f"{side}_team_id").alias("team_id"),
        F.col(f"{side}_team_name").alias("team_name"),
        F.col(f"{side}_team_score").alias("team_score"),
    )


def both_sides(games: DataFrame, *keep: str) -> DataFrame:
    """Both sides of every flat game row, with further columns to ``keep``, produced in one pass over the scan
    (``inline`` of a two-element array) instead of two scans and a union."""
    def side(s: str) -> Column:
        return F.struct(
            F.col("game_id").alias("game_id"),
            F.col(f"{s}_team_id").alias("team_id"),
            F.col(f"{s}_team_name").alias("team_name"),
            F.col(f"{s}_team_score").alias("team_score"),
        )
    return games.select(*keep, F.inline(F.array(side("home"), side("visitor"))))


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Whole-row deduplication over ``columns`` (all when omitted)."""
    return (df if columns is None else df.select(*columns)).distinct()


def team_games(games: DataFrame, teams: TeamSelection = DEFAULT_TEAMS) -> DataFrame:
    """One row per selected team per game, from both sides of every game row.

    Every landed row counts, so versions with different scores or names give
    separate rows for one game and team. ``games`` is flat (``flatten_games``).
    """
    return filter_teams(both_sides(games), teams).distinct()


TEAM_GAMES_SQL = """
WITH flat AS (
  SELECT CAST(id AS BIGINT) AS game_id,
         CASE WHEN regexp_full_match(trim(home_team.id, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(home_team.id, ' ') AS INTEGER) END AS home_team_id,
         home_team.full_name AS home_team_name, home_team_score,
         CASE WHEN regexp_full_match(trim(visitor_team.id, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(visitor_team.id, ' ') AS INTEGER) END AS visitor_team_id,
         visitor_team.full_name AS visitor_team_name, visitor_team_score
  FROM games)
SELECT DISTINCT * FROM (
  SELECT game_id, home_team_id AS team_id, home_team_name AS team_name, home_team_score AS team_score FROM flat
  UNION ALL
  SELECT game_id, visitor_team_id, visitor_team_name, visitor_team_score FROM flat)
WHERE team_id IN (1, 14, 17, 24)
"""

FLATTEN_GAMES_SQL = """
SELECT CAST(id AS BIGINT) AS game_id,
       CASE WHEN regexp_full_match(trim(home_team.id, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(home_team.id, ' ') AS INTEGER) END AS home_team_id,
       home_team.full_name AS home_team_name, home_team_score,
       CASE WHEN regexp_full_match(trim(visitor_team.id, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(visitor_team.id, ' ') AS INTEGER) END AS visitor_team_id,
       visitor_team.full_name AS visitor_team_name, visitor_team_score
FROM games
"""


def typed_games(games: DataFrame) -> DataFrame:
    """Landed game rows typed and cleaned, every version kept: integer team
    ids and scores, trimmed names, the game day as a date."""
    return games.select(
        F.col("id").alias("game_id"),
        "season",
        game_date("date").alias("game_date"),
        "status",
        "period",
        "postseason",
        int_text("home_team.id").alias("home_team_id"),
        F.trim("home_team.full_name").alias("home_team_name"),
        int_text("home_team_score").alias("home_score"),
        int_text("visitor_team.id").alias("visitor_team_id"),
        F.trim("visitor_team.full_name").alias("visitor_team_name"),
        int_text("visitor_team_score").alias("visitor_score"),
        "updated_at",
    )


def current_games(games: DataFrame) -> DataFrame:
    """Each game's current record (greatest ``updated_at``), typed and cleaned."""
    return latest_versions(typed_games(games), "game_id")


def game_facts(games: DataFrame) -> DataFrame:
    """The numeric facts of every landed game row: final flag, season, date,
    period, postseason, team ids and scores; every version kept."""
    return games.select(
        F.col("id").alias("game_id"),
        (F.col("status") == "Final").alias("is_final"),
        "season",
        game_date("date").alias("game_date"),
        "period",
        "postseason",
        int_text("home_team.id").alias("home_team_id"),
        int_text("visitor_team.id").alias("visitor_team_id"),
        int_text("home_team_score").alias("home_score"),
        int_text("visitor_team_score").alias("visitor_score"),
        "updated_at",
    )


def current_game_facts(games: DataFrame) -> DataFrame:
    """The numeric facts of each game's current record. All fixed-width, so
    picking the current version is a hash aggregate."""
    return latest_versions(game_facts(games), "game_id")


def select_games(games: DataFrame, teams: TeamSelection = DEFAULT_TEAMS,
                 seasons: Iterable[int] = (2023,)) -> DataFrame:
    """Games of the chosen seasons whose current record has a chosen team on
    either side. ``games`` is the landed games table."""
    cur = current_game_facts(games).filter(F.col("season").isin([int(s) for s in seasons]))
    if isinstance(teams, DataFrame):
        sides = cur.withColumn("team_id", F.explode(F.array("home_team_id", "visitor_team_id")))
        picked = filter_teams(sides, teams).dropDuplicates(["game_id"])
    else:
        t = [int(x) for x in teams]
        picked = cur.filter(F.col("home_team_id").isin(t) | F.col("visitor_team_id").isin(t))
    return picked.select("game_id", "home_team_id", "visitor_team_id")


LATEST_GAMES_SQL = """
SELECT id AS game_id, season,
  CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS game_date,
  status, period, postseason,
  CASE WHEN regexp_full_match(trim(home_team.id, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(home_team.id, ' ') AS INTEGER) END AS home_team_id,
  trim(home_team.full_name, ' ') AS home_team_name,
  CASE WHEN regexp_full_match(trim(home_team_score, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(home_team_score, ' ') AS INTEGER) END AS home_score,
  CASE WHEN regexp_full_match(trim(visitor_team.id, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(visitor_team.id, ' ') AS INTEGER) END AS visitor_team_id,
  trim(visitor_team.full_name, ' ') AS visitor_team_name,
  CASE WHEN regexp_full_match(trim(visitor_team_score, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(visitor_team_score, ' ') AS INTEGER) END AS visitor_score,
  updated_at::TIMESTAMP AS updated_at
FROM games
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

SELECT_GAMES_SQL = f"""
SELECT game_id, home_team_id, visitor_team_id FROM ({LATEST_GAMES_SQL}) g
WHERE season = 2023 AND (home_team_id IN (1, 14, 17, 24) OR visitor_team_id IN (1, 14, 17, 24))
"""
