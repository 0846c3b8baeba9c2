"""Player careers as ordered sequences of played lines.

A player's lines are ordered by game date, game id, then stat id. Windows
partition by player: a partition holds one career, bounded by the number of
games a player can play, however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.sql_text import CURRENT_GAMES, CURRENT_LINES, PLAYED, date_sql

ORDER = ["game_date", "game_id", "stat_id"]


def dated_played(played: DataFrame) -> DataFrame:
    """Played lines with a valid game date."""
    return played.filter(F.col("game_date").isNotNull())


def player_rolling_form(played: DataFrame, games_back: int = 4) -> DataFrame:
    """Average points over each played game and the ``games_back`` before it."""
    w = Window.partitionBy("player_id").orderBy(*ORDER).rowsBetween(-games_back, 0)
    return dated_played(played).select(
        "stat_id", "player_id", "game_id", "game_date", "pts",
        F.avg("pts").over(w).alias("rolling_pts"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_games"),
    )


def scoring_streaks(played: DataFrame, threshold: int = 20) -> DataFrame:
    """Each player's longest run of consecutive played games with at least
    ``threshold`` points; the earliest of equally long runs wins.

    Gaps and islands: within a player, the row number minus the row number
    among hot games is constant along a run.
    """
    w = Window.partitionBy("player_id").orderBy(*ORDER)
    hot = F.coalesce(F.col("pts") >= threshold, F.lit(False))
    seq = dated_played(played).select("player_id", *ORDER, hot.alias("hot"), F.row_number().over(w).alias("rn"))
    wh = Window.partitionBy("player_id", "hot").orderBy("rn")
    runs = (
        seq.filter("hot")
        .withColumn("run", F.col("rn") - F.row_number().over(wh))
        .groupBy("player_id", "run")
        .agg(F.count(F.lit(1)).alias("length"), F.min("rn").alias("start_rn"),
             F.min_by("game_id", "rn").alias("start_game_id"), F.max_by("game_id", "rn").alias("end_game_id"))
    )
    best = runs.groupBy("player_id").agg(
        F.max_by(F.struct("length", "start_game_id", "end_game_id"),
                 F.struct(F.col("length"), -F.col("start_rn"))).alias("b")
    )
    return best.select(
        "player_id", F.col("b.length").cast("int").alias("longest"),
        F.col("b.start_game_id").alias("start_game_id"), F.col("b.end_game_id").alias("end_game_id"),
    )


def career_milestones(played: DataFrame, step: int = 1000) -> DataFrame:
    """The game in which each player reached each multiple of ``step``
    career points (NULL points count as 0)."""
    w = Window.partitionBy("player_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    pts = F.coalesce(F.col("pts"), F.lit(0)).cast("bigint")
    s = dated_played(played).select("player_id", "game_id", "game_date", F.sum(pts).over(w).alias("cum"), pts.alias("p"))
    lo = F.floor((F.col("cum") - F.col("p")) / step) + 1
    hi = F.floor(F.col("cum") / step)
    return (
        s.filter(hi >= lo)
        .select("player_id", "game_id", "game_date", F.explode(F.sequence(lo, hi)).alias("k"))
        .select("player_id", (F.col("k") * step).cast("int").alias("milestone"), "game_id", "game_date")
    )


def player_team_history(played: DataFrame) -> DataFrame:
    """Stints: maximal runs of consecutive played lines for one team.

    Lines without a readable game date come after all others.
    """
    w = Window.partitionBy("player_id").orderBy(F.col("game_date").asc_nulls_last(), *ORDER[1:])
    p = played.filter(F.col("team_id").isNotNull())
    changed = F.coalesce(F.lag("team_id").over(w) != F.col("team_id"), F.lit(True)).cast("int")
    marked = p.select("player_id", "team_id", *ORDER, changed.alias("_c")).withColumn(
        "stint", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return marked.groupBy("player_id", "stint").agg(
        F.first("team_id").alias("team_id"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count(F.lit(1)).alias("games"),
    )


def _seq_sql(body: str, lines: str = f"{date_sql('game.date')} IS NOT NULL") -> str:
    return (
        f"WITH {CURRENT_GAMES}, {CURRENT_LINES}, {PLAYED},\n"
        f"seq AS (SELECT id AS stat_id, player.id AS player_id, game.id AS game_id, team.id AS team_id, pts,\n"
        f"        {date_sql('game.date')} AS game_date FROM played WHERE {lines})\n{body}"
    )


PLAYER_ROLLING_FORM_SQL = _seq_sql("""
SELECT stat_id, player_id, game_id, game_date, pts, avg(pts) OVER w AS rolling_pts,
       CAST(count(*) OVER w AS INTEGER) AS window_games
FROM seq WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id, stat_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
""")

SCORING_STREAKS_SQL = _seq_sql("""
, n AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, stat_id) AS rn,
               coalesce(pts >= 20, false) AS hot FROM seq),
h AS (SELECT *, rn - row_number() OVER (PARTITION BY player_id ORDER BY rn) AS run FROM n WHERE hot),
r AS (SELECT player_id, run, count(*) AS length, min(rn) AS start_rn, arg_min(game_id, rn) AS start_game_id,
             arg_max(game_id, rn) AS end_game_id FROM h GROUP BY 1, 2)
SELECT player_id, CAST(length AS INTEGER) AS longest, start_game_id, end_game_id FROM r
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY length DESC, start_rn) = 1
""")

CAREER_MILESTONES_SQL = _seq_sql("""
, c AS (SELECT player_id, game_id, game_date, coalesce(pts, 0) AS p,
        sum(coalesce(pts, 0)) OVER (PARTITION BY player_id ORDER BY game_date, game_id, stat_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM seq),
m AS (SELECT player_id, game_id, game_date, unnest(range(CAST(floor((cum - p) / 1000) + 1 AS BIGINT),
                                                          CAST(floor(cum / 1000) + 1 AS BIGINT))) AS k FROM c)
SELECT player_id, CAST(k * 1000 AS INTEGER) AS milestone, game_id, game_date FROM m
""")

PLAYER_TEAM_HISTORY_SQL = _seq_sql("""
, s AS (SELECT *, CASE WHEN lag(team_id) OVER w IS DISTINCT FROM team_id THEN 1 ELSE 0 END AS c FROM seq
        WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id, stat_id)),
t AS (SELECT *, sum(c) OVER (PARTITION BY player_id ORDER BY game_date, game_id, stat_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint FROM s)
SELECT player_id, CAST(stint AS INTEGER) AS stint, any_value(team_id) AS team_id, min(game_date) AS first_date,
       max(game_date) AS last_date, count(*) AS games
FROM t GROUP BY 1, 2
""", "team.id IS NOT NULL")
