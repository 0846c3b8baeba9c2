"""Validity spans: which state each game record had, from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.sql_text import date_sql, int_sql
from courtside.operators.games import typed_games

STATE = ["season", "game_date", "status", "period", "home_team_id", "visitor_team_id", "home_score", "visitor_score"]


def game_versions(games: DataFrame) -> DataFrame:
    """Each landed version of each game once: game_id, updated_at and its state.

    Copies collapse inside each task before the shuffle, however often a version landed.
    """
    typed = typed_games(games).select("game_id", "updated_at", F.struct(*STATE).alias("state"))
    return typed.groupBy("game_id", "updated_at").agg(F.first("state").alias("state")).select("game_id", "updated_at", "state.*")


def validity_spans(versions: DataFrame) -> DataFrame:
    """One row for each run of versions with equal state, NULL equal to NULL.

    A run is valid from its first version until the next run's; the last has no end.
    """
    by_time = Window.partitionBy("game_id").orderBy("updated_at")
    state = F.struct(*STATE)
    starts = versions.withColumn("before", F.lag(state).over(by_time)).filter(~F.col("before").eqNullSafe(state))
    return starts.select(
        "game_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to"), *STATE
    )


GAME_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT id AS game_id, updated_at::TIMESTAMP AS landed, season, {date_sql('date')} AS game_date, status, period,
         {int_sql('home_team.id')} AS home_team_id, {int_sql('visitor_team.id')} AS visitor_team_id,
         {int_sql('home_team_score')} AS home_score, {int_sql('visitor_team_score')} AS visitor_score
  FROM games),
s AS (SELECT *, {{'a': season, 'b': game_date, 'c': status, 'd': period, 'e': home_team_id, 'f': visitor_team_id,
                  'g': home_score, 'h': visitor_score}}::VARCHAR AS state FROM v),
r AS (SELECT * FROM s QUALIFY lag(state) OVER (PARTITION BY game_id ORDER BY landed) IS DISTINCT FROM state)
SELECT game_id, landed AS valid_from, lead(landed) OVER (PARTITION BY game_id ORDER BY landed) AS valid_to, season, game_date, status, period,
       home_team_id, visitor_team_id, home_score, visitor_score FROM r
"""
