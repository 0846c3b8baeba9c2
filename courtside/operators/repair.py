"""Missing player ids of stat lines, found again from name, team and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import name_key

NAMES = ["player_first_name", "player_last_name"]
KEYS = ["first", "last", "team_id", "season"]


def named(rows: DataFrame) -> DataFrame:
    """``rows`` with comparable names in ``first`` and ``last`` instead of the names as landed."""
    return rows.withColumns({"first": name_key(NAMES[0]), "last": name_key(NAMES[1])}).drop(*NAMES)


def repaired_ids(lines: DataFrame) -> DataFrame:
    """(stat_id, candidates, player_id) of each current line without a player id.

    lines: stat_id, game_id, season, team_id, player_id and the player's names. A line's candidates are
    the players that other lines of its team and season name alike, less
    everyone with a line in the same game; one candidate alone is the player.

    Names are made comparable once for each player, team and season rather than
    for each line, and only games with a missing id are searched for their players.
    """
    missing = named(lines.filter("player_id IS NULL").select("stat_id", "game_id", "season", "team_id", *NAMES))
    known = lines.filter("player_id IS NOT NULL AND team_id IS NOT NULL AND season IS NOT NULL")
    players = named(known.select("player_id", "team_id", "season", *NAMES).distinct()).distinct()

    askable = missing.filter("first IS NOT NULL OR last IS NOT NULL").alias("m")
    alike = [F.col(f"m.{key}").eqNullSafe(F.col(f"p.{key}")) for key in KEYS]
    found = askable.join(players.alias("p"), alike).select("m.stat_id", "m.game_id", "p.player_id")
    there = lines.filter("player_id IS NOT NULL").select("game_id", "player_id").join(missing.select("game_id").distinct(), "game_id", "left_semi")
    free = found.join(there, ["game_id", "player_id"], "left_anti")
    counted = free.groupBy("stat_id").agg(F.countDistinct("player_id").alias("candidates"), F.max("player_id").alias("one"))
    return missing.select("stat_id").join(counted, "stat_id", "left").select(
        "stat_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("candidates") == 1, F.col("one")).alias("player_id")
    )


_KEY_SQL = "lower(regexp_replace(trim(nfc_normalize(player.{0}), ' '), ' +', ' ', 'g'))"

REPAIR_PLAYER_IDS_SQL = f"""
WITH c AS (
  SELECT id AS stat_id, game.id AS game_id, game.season AS season, team.id AS team_id, player.id AS player_id,
         {_KEY_SQL.format('first_name')} AS f, {_KEY_SQL.format('last_name')} AS l
  FROM stat_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
found AS (
  SELECT DISTINCT m.stat_id, p.player_id FROM c m JOIN c p
    ON m.f IS NOT DISTINCT FROM p.f AND m.l IS NOT DISTINCT FROM p.l AND m.team_id = p.team_id AND m.season = p.season
  WHERE m.player_id IS NULL AND p.player_id IS NOT NULL AND (m.f IS NOT NULL OR m.l IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM c o WHERE o.game_id = m.game_id AND o.player_id = p.player_id))
SELECT c.stat_id, count(found.player_id) AS candidates, CASE WHEN count(found.player_id) = 1 THEN max(found.player_id) END AS player_id
FROM c LEFT JOIN found USING (stat_id) WHERE c.player_id IS NULL GROUP BY 1
"""
