"""Teams with and without a player, and what they allow their opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.sql_text import CURRENT_GAMES, CURRENT_LINES, GAME_RESULTS, seconds_sql
from courtside.operators.results import game_results, team_sides
from courtside.operators.stats import METRICS

TEAM_SEASON = ["season", "team_id"]


def result_sides(games: DataFrame) -> DataFrame:
    """Both sides of each finished game between two different teams."""
    return team_sides(game_results(games).filter("home_team_id != visitor_team_id"))


def with_without_player(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Results of each team in the games a player played for it, and in its others of the season.

    lines: played lines (game_id, team_id, player_id). What a team did without a
    player is its season less what it did with that player, so no player ever meets
    the games missed.
    """
    sides = result_sides(games).select(*TEAM_SEASON, "game_id", F.col("won").cast("int").alias("won"), (F.col("points") - F.col("opp_points")).alias("margin"))
    played = lines.select("game_id", "team_id", "player_id").distinct().join(sides, ["game_id", "team_id"])
    sums = lambda end: [F.count(F.lit(1)).alias(f"games{end}"), F.sum("won").alias(f"wins{end}"), F.sum("margin").alias(f"margin{end}")]
    own = played.groupBy(*TEAM_SEASON, "player_id").agg(*sums("")).alias("own")
    whole = played.dropDuplicates(["game_id", "team_id"]).groupBy(*TEAM_SEASON).agg(*sums("")).alias("whole")
    same = F.col("own.season").eqNullSafe(F.col("whole.season")) & (F.col("own.team_id") == F.col("whole.team_id"))
    less = lambda name: F.col(f"whole.{name}") - F.col(f"own.{name}")
    return own.join(whole, same).select(
        "own.season", "own.team_id", "own.player_id",
        F.col("own.games").alias("games_with"), F.col("own.wins").alias("wins_with"), (F.col("own.margin") / F.col("own.games")).alias("margin_with"),
        less("games").alias("games_without"), less("wins").alias("wins_without"), F.try_divide(less("margin"), less("games")).alias("margin_without"),
    )


def defense_by_position(lines: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Points, rebounds, assists and blocks that each team allows a game, by the opponents' position.

    lines: current lines (game_id, team_id, player_id and the metrics). The divisor
    counts all games with an opposing line, whether or not the position was played.
    """
    against = result_sides(games).select("game_id", "season", "team_id", F.col("opponent_id").alias("opponent"))
    position = F.substring("position", 1, 1)
    groups = players.select(F.col("id").alias("player_id"), F.when(position.isin("G", "F", "C"), position).alias("position_group"))
    allowed = lines.select("game_id", F.col("team_id").alias("opponent"), "player_id", *METRICS).join(against, ["game_id", "opponent"]).join(groups, "player_id", "left")
    # each team-game first, so that the count of games sees few rows
    by_game = allowed.groupBy(*TEAM_SEASON, "game_id", "position_group").agg(*[F.sum(m).alias(m) for m in METRICS])
    by_group = by_game.groupBy(*TEAM_SEASON, "position_group").agg(*[F.sum(m).alias(m) for m in METRICS]).alias("g")
    n = by_game.groupBy(*TEAM_SEASON).agg(F.countDistinct("game_id").alias("games")).alias("n")
    same = F.col("g.season").eqNullSafe(F.col("n.season")) & (F.col("g.team_id") == F.col("n.team_id"))
    return by_group.join(n, same).select("g.season", "g.team_id", "position_group", "games", *[(F.col(m) / F.col("games")).alias(m) for m in METRICS])


_SIDES_SQL = f"""{CURRENT_GAMES}, {CURRENT_LINES}, {GAME_RESULTS},
sides AS (
  SELECT game_id, season, home_team_id AS team_id, visitor_team_id AS opponent, home_score - visitor_score AS margin FROM results WHERE home_team_id != visitor_team_id
  UNION ALL SELECT game_id, season, visitor_team_id, home_team_id, visitor_score - home_score FROM results WHERE home_team_id != visitor_team_id)"""

WITH_WITHOUT_PLAYER_SQL = f"""
WITH {_SIDES_SQL},
p AS (SELECT DISTINCT s.*, l.player.id AS player_id FROM cur_lines l JOIN sides s ON l.game.id = s.game_id AND l.team.id = s.team_id
      WHERE l.player.id IS NOT NULL AND {seconds_sql('l.min')} > 0),
t AS (SELECT DISTINCT game_id, season, team_id, margin FROM p),
k AS (SELECT DISTINCT season, team_id, player_id FROM p),
j AS (SELECT k.*, t.margin, EXISTS (SELECT 1 FROM p WHERE p.game_id = t.game_id AND p.team_id = t.team_id AND p.player_id = k.player_id) AS there
      FROM k JOIN t ON k.season IS NOT DISTINCT FROM t.season AND k.team_id = t.team_id)
SELECT season, team_id, player_id,
       count(*) FILTER (WHERE there) AS games_with, count(*) FILTER (WHERE there AND margin > 0) AS wins_with, avg(margin) FILTER (WHERE there) AS margin_with,
       count(*) FILTER (WHERE NOT there) AS games_without, count(*) FILTER (WHERE NOT there AND margin > 0) AS wins_without, avg(margin) FILTER (WHERE NOT there) AS margin_without
FROM j GROUP BY ALL
"""

DEFENSE_BY_POSITION_SQL = f"""
WITH {_SIDES_SQL},
a AS (SELECT s.season, s.team_id, s.game_id, l.pts, l.reb, l.ast, l.blk,
        CASE WHEN p.position[1] IN ('G', 'F', 'C') THEN p.position[1] END AS position_group
      FROM cur_lines l JOIN sides s ON l.game.id = s.game_id AND l.team.id = s.opponent LEFT JOIN players p ON p.id = l.player.id),
n AS (SELECT season, team_id, count(DISTINCT game_id) AS games FROM a GROUP BY ALL)
SELECT a.season, a.team_id, position_group, games, sum(pts) / games AS pts, sum(reb) / games AS reb, sum(ast) / games AS ast, sum(blk) / games AS blk
FROM a JOIN n ON a.season IS NOT DISTINCT FROM n.season AND a.team_id = n.team_id
GROUP BY a.season, a.team_id, position_group, games
"""
