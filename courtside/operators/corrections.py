"""What changed on the way: corrections of stat lines, and pages against landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.sql_text import CURRENT_GAMES
from courtside.operators.lines import final_game_ids
from courtside.operators.stats import METRICS
from courtside.sources.pages import STATS_REQUEST, STAT_RECORD, parse_pages

TEAM_GAME = ["game_id", "team_id"]


def report_corrections(stat_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Team-games whose totals or leaders differ between first landings and current lines.

    One aggregate picks the oldest and the newest version of each line. Only
    team-games in which some line changed can differ, so only their lines are
    summed and compared, both versions in one pass.
    """
    line = F.struct(
        F.col("game.id").alias("game_id"), F.col("team.id").alias("team_id"), F.col("player.id").alias("player_id"),
        F.col("player.last_name").alias("last_name"), *METRICS,
    )
    versions = stat_lines.select("id", "updated_at", line.alias("line")).groupBy("id").agg(
        F.min_by("line", "updated_at").alias("old"), F.max_by("line", "updated_at").alias("new")
    )
    both = F.array(F.struct(F.lit(False).alias("is_new"), F.col("old").alias("line")), F.struct(F.lit(True).alias("is_new"), F.col("new").alias("line")))
    touched = versions.filter(~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(both)).select("line.game_id", "line.team_id").distinct()
    lines = versions.select(F.inline(both)).select("is_new", "line.*").join(touched, TEAM_GAME, "left_semi").join(final_game_ids(games), "game_id", "left_semi")

    measured = lines.select("is_new", *TEAM_GAME, "player_id", "last_name", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS
    ])))
    place = F.struct(F.col("value").isNull(), -F.col("value").cast("long"), F.col("last_name").isNotNull(), "last_name")
    key = [*TEAM_GAME, "metric"]
    placed = measured.withColumn("place", place).withColumn("first", F.min("place").over(Window.partitionBy("is_new", *key)))
    side = lambda is_new: F.col("is_new") == is_new
    leaders = lambda is_new: F.sort_array(F.collect_set(F.when(side(is_new) & (F.col("place") == F.col("first")), F.col("player_id"))))
    total = lambda is_new: F.sum(F.when(side(is_new), F.col("value")))
    compared = placed.groupBy(*key).agg(
        total(False).alias("old_total"), total(True).alias("new_total"), leaders(False).alias("old_leaders"), leaders(True).alias("new_leaders")
    )
    same = F.col("old_total").eqNullSafe(F.col("new_total")) & (F.col("old_leaders") == F.col("new_leaders"))
    return compared.filter(~same)


def _version_sql(name: str, order: str) -> str:
    return f"""
{name}_l AS (SELECT game.id AS game_id, team.id AS team_id, player.id AS player_id, player.last_name AS last_name, pts, reb, ast, blk FROM (
    SELECT * FROM stat_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at {order}) = 1)
  WHERE team.id IS NOT NULL AND game.id IN (SELECT id FROM cur_games WHERE status = 'Final')),
{name}_m AS (SELECT game_id, team_id, player_id, last_name, unnest(['pts', 'reb', 'ast', 'blk']) AS metric, unnest([pts, reb, ast, blk]) AS value FROM {name}_l),
{name}_r AS (SELECT *, rank() OVER (PARTITION BY game_id, team_id, metric ORDER BY value DESC NULLS LAST, last_name NULLS FIRST) AS place FROM {name}_m),
{name} AS (SELECT game_id, team_id, metric, CAST(sum(value) AS BIGINT) AS total,
    coalesce(list_sort(list(DISTINCT player_id) FILTER (WHERE place = 1 AND player_id IS NOT NULL)), []) AS leaders FROM {name}_r GROUP BY ALL)"""


REPORT_CORRECTIONS_SQL = f"""
WITH {CURRENT_GAMES}, {_version_sql('o', 'ASC')}, {_version_sql('n', 'DESC')}
SELECT game_id, team_id, metric, o.total AS old_total, n.total AS new_total,
       coalesce(o.leaders, []) AS old_leaders, coalesce(n.leaders, []) AS new_leaders
FROM o FULL JOIN n USING (game_id, team_id, metric)
WHERE o.total IS DISTINCT FROM n.total OR coalesce(o.leaders, []) != coalesce(n.leaders, [])
"""


def landed_stats_audit(pages: DataFrame, stat_lines: DataFrame) -> DataFrame:
    """Every field in which a stat record of the API pages differs from its first landed line.

    A record counts as its earliest valid page has it. Records that never landed
    give one row for the field ``id``.
    """
    fields = {
        "game_id": "game.id", "team_id": "team.id", "player_id": "player.id",
        "first_name": "player.first_name", "last_name": "player.last_name", **{m: m for m in METRICS},
    }
    parsed = parse_pages(pages.filter(F.col("request").startswith(STATS_REQUEST)), STAT_RECORD).filter("valid")
    records = parsed.select("fetch_id", F.posexplode("page.data").alias("place", "r")).filter("r.id IS NOT NULL")
    values = lambda row: F.struct(*[F.col(row + path).cast("string").alias(name) for name, path in fields.items()])
    paged = records.select(F.col("r.id").alias("stat_id"), F.struct("fetch_id", "place").alias("order"), values("r.").alias("v"))
    paged = paged.groupBy("stat_id").agg(F.min_by("v", "order").alias("page"))
    landed = stat_lines.select(F.col("id").alias("stat_id"), "updated_at", values("").alias("v"))
    landed = landed.join(paged.select("stat_id"), "stat_id", "left_semi").groupBy("stat_id").agg(F.min_by("v", "updated_at").alias("line"))

    pair = lambda name, page, line: F.struct(F.lit(name).alias("field"), page.alias("page_value"), line.alias("table_value"))
    differing = F.array(*[pair(name, F.col(f"page.{name}"), F.col(f"line.{name}")) for name in fields])
    lost = F.array(pair("id", F.col("stat_id").cast("string"), F.lit(None).cast("string")))
    compared = paged.join(landed, "stat_id", "left").select("stat_id", F.inline(F.when(F.col("line").isNull(), lost).otherwise(differing)))
    return compared.filter(~F.col("page_value").eqNullSafe(F.col("table_value")))
