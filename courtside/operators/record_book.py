"""How single-game records were broken over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.sql_text import CURRENT_GAMES, CURRENT_LINES, PLAYED, date_sql
from courtside.operators.sequences import ORDER, dated_played
from courtside.operators.stats import METRICS


def record_book(played: DataFrame) -> DataFrame:
    """Every line that set a record, in the league's book (team_id NULL) and its team's.

    Lines follow each other by game date, game id and stat id. A line sets a record if
    its value is above 0 and above that of every earlier line in the book; the
    record stands until ``broken_on``, or still does where that is NULL.

    Only the first line with each value can set a record. Each task thus reduces its
    lines to one for each book, metric and value, so that the league's book needs no more
    than one row for each value ever reached, however many lines there are.
    """
    books = F.when(F.col("team_id").isNull(), F.array("team_id")).otherwise(F.array(F.lit(None).cast("int"), "team_id"))
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
    entries = (
        dated_played(played)
        .select(F.struct(*ORDER, "player_id").alias("line"), F.explode(books).alias("team_id"), values.alias("values"))
        .select("line", "team_id", F.inline("values"))
        .filter("value > 0")
    )
    firsts = entries.groupBy("team_id", "metric", "value").agg(F.min("line").alias("line"))
    in_order = Window.partitionBy("team_id", "metric").orderBy("line")
    best_before = F.max("value").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    records = firsts.withColumn("best", best_before).filter("best IS NULL OR value > best")
    return records.select(
        "team_id", "metric", "line.stat_id", "line.player_id", "line.game_id", "line.game_date", "value",
        F.lead("line.game_date").over(in_order).alias("broken_on"),
    )


RECORD_BOOK_SQL = f"""
WITH {CURRENT_GAMES}, {CURRENT_LINES}, {PLAYED},
dated AS (SELECT *, {date_sql('game.date')} AS game_date FROM played WHERE {date_sql('game.date')} IS NOT NULL),
books AS (
  SELECT CAST(NULL AS INTEGER) AS book, * FROM dated
  UNION ALL SELECT team.id, * FROM dated WHERE team.id IS NOT NULL),
entries AS (
  SELECT book, id AS stat_id, player.id AS player_id, game.id AS game_id, game_date,
         unnest(['pts', 'reb', 'ast', 'blk']) AS metric, unnest([pts, reb, ast, blk]) AS value FROM books),
compared AS (
  SELECT *, max(value) OVER (PARTITION BY book, metric ORDER BY game_date, game_id, stat_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM entries)
SELECT book AS team_id, metric, stat_id, player_id, game_id, game_date, value,
       lead(game_date) OVER (PARTITION BY book, metric ORDER BY game_date, game_id, stat_id) AS broken_on
FROM compared WHERE value > coalesce(best, 0)
"""
