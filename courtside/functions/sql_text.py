"""DuckDB SQL fragments for the SQL statements that tests compare the
Spark queries with. They state the same rules as ``text.py`` in SQL."""

from __future__ import annotations


def int_sql(expr: str) -> str:
    """Integer text after trimming spaces; anything else is NULL."""
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def date_sql(expr: str) -> str:
    """Date from the first ten characters; invalid gives NULL."""
    h = f"substr({expr}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({h}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({h} AS DATE) END)"


def seconds_sql(expr: str) -> str:
    """Seconds from 'MM:SS' or 'MM' minutes text; anything else is NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]+:[0-9]{{2}}') "
        f"THEN CAST(split_part({expr}, ':', 1) AS INTEGER) * 60 + CAST(split_part({expr}, ':', 2) AS INTEGER) "
        f"WHEN regexp_full_match({expr}, '[0-9]+') THEN CAST({expr} AS INTEGER) * 60 END)"
    )


# Current game records and current stat lines: the greatest updated_at per id.
CURRENT_GAMES = (
    "cur_games AS (SELECT * FROM games "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"
)
CURRENT_LINES = (
    "cur_lines AS (SELECT * FROM stat_lines "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"
)

# Finished games with integer team ids and scores, as one clean row each.
GAME_RESULTS = f"""results AS (
  SELECT id AS game_id, season, {date_sql('date')} AS game_date, postseason,
         {int_sql('home_team.id')} AS home_team_id, {int_sql('visitor_team.id')} AS visitor_team_id,
         {int_sql('home_team_score')} AS home_score, {int_sql('visitor_team_score')} AS visitor_score, period
  FROM cur_games WHERE status = 'Final'
    AND {int_sql('home_team.id')} IS NOT NULL AND {int_sql('visitor_team.id')} IS NOT NULL
    AND {int_sql('home_team_score')} IS NOT NULL AND {int_sql('visitor_team_score')} IS NOT NULL)"""

# Current lines of finished games with a player, and their seconds played.
FINAL_LINES = f"""final_lines AS (
  SELECT l.*, {seconds_sql('l.min')} AS seconds FROM cur_lines l
  WHERE l.game.id IN (SELECT id FROM cur_games WHERE status = 'Final') AND l.player.id IS NOT NULL)"""

# ... and those of them with more than zero seconds played.
PLAYED = FINAL_LINES + """,
played AS (SELECT * FROM final_lines WHERE seconds > 0)"""
