"""The player dimension and name hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import int_text, name_key


def players_clean(players: DataFrame) -> DataFrame:
    """Typed player dimension: display name, height in inches, weight,
    jersey number and position group."""
    first, last = F.trim("first_name"), F.trim("last_name")
    height = r"^([0-9]+)-([0-9]+)$"
    pos = F.substring("position", 1, 1)
    return players.select(
        F.col("id").alias("player_id"),
        F.when(first.isNotNull() | last.isNotNull(), F.concat_ws(" ", first, last)).alias("display_name"),
        F.when(
            F.col("height").rlike(height),
            F.regexp_extract("height", height, 1).try_cast("int") * 12
            + F.regexp_extract("height", height, 2).try_cast("int"),
        ).alias("height_inches"),
        int_text("weight").alias("weight_lbs"),
        int_text("jersey_number").alias("jersey"),
        F.when(pos.isin("G", "F", "C"), pos).alias("position_group"),
        "team_id", "country", "draft_year", "draft_round", "draft_number",
    )


def namesakes(players: DataFrame) -> DataFrame:
    """Display names shared by several distinct players, compared after NFC
    normalization, trimming, collapsing inner spaces and lower-casing."""
    named = players.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select(
        F.col("id").alias("player_id"),
        F.concat_ws(" ", name_key("first_name"), name_key("last_name")).alias("name_key"),
    )
    return (
        named.groupBy("name_key")
        .agg(F.countDistinct("player_id").alias("player_count"),
             F.sort_array(F.collect_set("player_id")).alias("player_ids"))
        .filter(F.col("player_count") >= 2)
    )


def name_variants(stat_lines: DataFrame, players: DataFrame) -> DataFrame:
    """Players whose name text differs across their stat lines, and whether
    the variants agree once normalized.

    The distinct (player, first, last) triples are found first, so the
    Python normalization runs once per variant, not once per line.
    """
    pairs = (
        stat_lines.filter(F.col("player.id").isNotNull())
        .select(F.col("player.id").alias("player_id"),
                F.col("player.first_name").alias("f"), F.col("player.last_name").alias("l"))
        .distinct()
    )
    grouped = pairs.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.collect_set(F.struct(name_key("f").alias("f"), name_key("l").alias("l"))).alias("_norm"),
    ).filter(F.col("variants") >= 2)
    canon = players.select(F.col("id").alias("player_id"),
                           F.col("first_name").alias("canonical_first"),
                           F.col("last_name").alias("canonical_last"))
    return grouped.join(canon, "player_id", "left").select(
        "player_id", "variants", "canonical_first", "canonical_last",
        (F.size("_norm") == 1).alias("normalized_equal"),
    )


PLAYERS_CLEAN_SQL = """
SELECT id AS player_id,
  CASE WHEN first_name IS NOT NULL OR last_name IS NOT NULL
       THEN concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) END AS display_name,
  CASE WHEN regexp_full_match(height, '[0-9]+-[0-9]+')
       THEN TRY_CAST(split_part(height, '-', 1) AS INTEGER) * 12 + TRY_CAST(split_part(height, '-', 2) AS INTEGER)
       END AS height_inches,
  CASE WHEN regexp_full_match(trim(weight, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(weight, ' ') AS INTEGER) END
    AS weight_lbs,
  CASE WHEN regexp_full_match(trim(jersey_number, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(jersey_number, ' ') AS INTEGER) END AS jersey,
  CASE WHEN substr(position, 1, 1) IN ('G', 'F', 'C') THEN substr(position, 1, 1) END AS position_group,
  team_id, country, draft_year, draft_round, draft_number
FROM players
"""


def _norm_sql(c: str) -> str:
    return f"lower(regexp_replace(trim(nfc_normalize({c}), ' '), ' +', ' ', 'g'))"


NAMESAKES_SQL = f"""
SELECT {_norm_sql('first_name')} || ' ' || {_norm_sql('last_name')} AS name_key,
       count(DISTINCT id) AS player_count, list_sort(list(DISTINCT id)) AS player_ids
FROM players WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

NAME_VARIANTS_SQL = f"""
WITH p AS (SELECT DISTINCT player.id AS player_id, player.first_name AS f, player.last_name AS l
           FROM stat_lines WHERE player.id IS NOT NULL),
g AS (SELECT player_id, count(*) AS variants,
             count(DISTINCT ({_norm_sql('f')}, {_norm_sql('l')})) AS n
      FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT g.player_id, g.variants, pl.first_name AS canonical_first, pl.last_name AS canonical_last,
       g.n = 1 AS normalized_equal
FROM g LEFT JOIN players pl ON pl.id = g.player_id
"""
