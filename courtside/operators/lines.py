"""Current stat lines in the context of their games.

Most season statistics count *played lines*: the current version of each
stat line, whose game's current record is final, with a player, and with
minutes that parse above zero seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import game_date, minutes_to_seconds
from courtside.functions.text import ColumnOrName
from courtside.operators.games import current_game_facts
from courtside.operators.versions import latest_versions
from courtside.sources.tables import STAT_METRICS


def final_game_ids(games: DataFrame) -> DataFrame:
    """Ids of games whose current record is final."""
    cur = latest_versions(
        games.select(F.col("id").alias("game_id"), (F.col("status") == "Final").alias("is_final"), "updated_at"),
        "game_id",
    )
    return cur.filter("is_final").select("game_id")


def final_game_lines(stat_lines: DataFrame, games: DataFrame,
                     metrics: tuple[ColumnOrName, ...] = STAT_METRICS) -> DataFrame:
    """Current lines of games whose current record is final, with a player.

    Columns: stat_id, game_id, season and game_date (from the line's game),
    team_id, player_id, seconds played, the requested ``metrics`` and
    updated_at. Minutes and the game date are parsed before the current
    version is picked, so that pick is a hash aggregate over numbers only,
    and only the requested columns are read. Each metric takes memory for every
    line, so pass an expression where several only serve to compute one number.
    The final-game filter is a semi
    join on game id (one row per game), broadcast by AQE when small.
    """
    flat = stat_lines.select(
        F.col("id").alias("stat_id"),
        F.col("game.id").alias("game_id"),
        F.col("game.season").alias("season"),
        game_date("game.date").alias("game_date"),
        F.col("team.id").alias("team_id"),
        F.col("player.id").alias("player_id"),
        minutes_to_seconds("min").alias("seconds"),
        *metrics,
        "updated_at",
    )
    cur = latest_versions(flat, "stat_id").filter(F.col("player_id").isNotNull())
    return cur.join(final_game_ids(games), "game_id", "left_semi")


def played_lines(stat_lines: DataFrame, games: DataFrame,
                 metrics: tuple[ColumnOrName, ...] = STAT_METRICS) -> DataFrame:
    """Final-game lines with a player and more than zero seconds played."""
    return final_game_lines(stat_lines, games, metrics).filter(F.col("seconds") > 0)


__all__ = ["current_game_facts", "final_game_ids", "final_game_lines", "played_lines"]
