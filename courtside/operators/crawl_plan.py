"""What the next crawl should fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.operators.games import current_game_facts
from courtside.operators.quality import GAMES_WITHOUT_STATS_SQL, SCORE_RECONCILIATION_SQL, games_without_stats, score_reconciliation
from courtside.sources.pages import MISSING_PAGES_SQL, _PAGES_SQL, missing_keys, never_landed, request_key, with_requests

GAMES_A_REQUEST = 100


def stat_requests(games: DataFrame, batch_size: int = GAMES_A_REQUEST) -> DataFrame:
    """Requests for the stat lines of ``games`` (game_id, season), up to ``batch_size`` games each.

    A season's games are numbered by id in one task: two integers for each game of one
    league's season.
    """
    place = F.row_number().over(Window.partitionBy("season").orderBy("game_id")) - 1
    batches = games.withColumn("batch", F.floor(place / batch_size)).groupBy("season", "batch").agg(F.sort_array(F.collect_list("game_id")).alias("ids"))
    ids = F.array_join(F.transform("ids", lambda game: F.concat(F.lit("game_ids[]="), game.cast("string"))), "&")
    season = F.coalesce(F.concat(F.lit("&seasons[]="), F.col("season").cast("string")), F.lit(""))
    return batches.select(F.concat(F.lit("stats?"), ids, season).alias("request"), F.lit("0").alias("cursor"))


def next_crawl(parsed_pages: DataFrame, games: DataFrame, stat_lines: DataFrame, batch_size: int = GAMES_A_REQUEST) -> DataFrame:
    """Pages to fetch next: those that no crawl landed validly though one should have, and the
    stat lines of finished games that have none or whose points don't add up to the score."""
    page = ["request_key", "cursor"]
    expected = missing_keys(parsed_pages).select(*page, F.lit(False).alias("landed"))
    landed = parsed_pages.filter("valid AND request IS NOT NULL").select(request_key().alias("request_key"), "cursor", F.lit(True).alias("landed"))
    missing = never_landed(expected.union(landed), *page)
    doubtful = games_without_stats(games, stat_lines).select("game_id").union(score_reconciliation(games, stat_lines).select("game_id")).distinct()
    with_season = current_game_facts(games).select("game_id", "season").join(doubtful, "game_id", "left_semi")
    requests = stat_requests(with_season, batch_size).withColumn("request_key", request_key()).join(missing, page, "left_anti")
    return with_requests(missing, parsed_pages).select("request", "cursor").union(requests.select("request", "cursor"))


NEXT_CRAWL_SQL = f"""
WITH landed AS (SELECT request, cursor FROM {_PAGES_SQL} WHERE valid),
missing AS (SELECT request, cursor FROM ({MISSING_PAGES_SQL}) EXCEPT SELECT request, cursor FROM landed),
doubtful AS (SELECT game_id FROM ({GAMES_WITHOUT_STATS_SQL}) UNION SELECT game_id FROM ({SCORE_RECONCILIATION_SQL})),
numbered AS (
  SELECT id, season, (row_number() OVER (PARTITION BY season ORDER BY id) - 1) // 100 AS batch
  FROM (SELECT id, max_by(season, updated_at) FILTER (WHERE updated_at = newest) AS season
        FROM (SELECT *, max(updated_at) OVER (PARTITION BY id) AS newest FROM games) GROUP BY id)
  WHERE id IN (SELECT game_id FROM doubtful))
SELECT * FROM missing
UNION
SELECT 'stats?' || string_agg('game_ids[]=' || id, '&' ORDER BY id) || coalesce('&seasons[]=' || season, ''), '0'
FROM numbered GROUP BY season, batch
"""
