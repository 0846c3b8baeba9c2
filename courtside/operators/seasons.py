"""Season and career statistics over played lines.

Every aggregate here is a hash aggregate with partial aggregation, so a hot
player, team or season is reduced inside each task before the shuffle;
windows only run over already-aggregated rows (one per player and season).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.sql_text import CURRENT_GAMES, CURRENT_LINES, FINAL_LINES, GAME_RESULTS, PLAYED
from courtside.operators.lines import final_game_ids
from courtside.operators.stats import current_stat_lines

METRICS = ("pts", "reb", "ast", "blk")
SHOOTING = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "pts")
GAME_SCORE_INPUTS = ("pts", "fgm", "fga", "fta", "ftm", "oreb", "dreb", "stl", "ast", "blk", "pf", "turnover")


def player_season_averages(played: DataFrame) -> DataFrame:
    """Games played and per-game points, rebounds, assists and blocks."""
    return played.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pts").alias("ppg"), F.avg("reb").alias("rpg"),
        F.avg("ast").alias("apg"), F.avg("blk").alias("bpg"),
    )


def player_career_totals(played: DataFrame) -> DataFrame:
    """Career totals, season span and number of teams per player."""
    return played.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("pts").alias("points"), F.sum("reb").alias("rebounds"),
        F.sum("ast").alias("assists"), F.sum("blk").alias("blocks"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.countDistinct("team_id").alias("teams"),
    )


def season_leaders(played: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` players per season on each metric's total, ties at the cut
    kept. The rank filter plans as a per-partition group limit."""
    totals = played.filter(F.col("season").isNotNull()).groupBy("season", "player_id").agg(
        *[F.sum(m).alias(m) for m in METRICS]
    )
    long = totals.select(
        "season", "player_id",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])),
    ).filter(F.col("value").isNotNull())
    w = Window.partitionBy("season", "metric").orderBy(F.col("value").desc())
    return (
        long.withColumn("rank", F.rank().over(w))
        .filter(F.col("rank") <= top)
        .select("season", "metric", "player_id", "rank", "value")
    )


def double_doubles(played: DataFrame) -> DataFrame:
    """Double-doubles and triple-doubles per player and season."""
    tens = sum(F.coalesce((F.col(c) >= 10).cast("int"), F.lit(0)) for c in ("pts", "reb", "ast", "stl", "blk"))
    return played.withColumn("_tens", tens).groupBy("player_id", "season").agg(
        F.count(F.when(F.col("_tens") >= 2, 1)).alias("double_doubles"),
        F.count(F.when(F.col("_tens") >= 3, 1)).alias("triple_doubles"),
    )


def shooting_splits(played: DataFrame) -> DataFrame:
    """Season shooting totals and percentages, true shooting included,
    recomputed from makes and attempts."""
    cols = SHOOTING
    t = played.groupBy("player_id", "season").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )

    def ratio(num, den):
        return F.when(den != 0, num / den)

    return t.select(
        "player_id", "season", *cols,
        ratio(F.col("fgm"), F.col("fga")).alias("fg_pct"),
        ratio(F.col("fg3m"), F.col("fg3a")).alias("fg3_pct"),
        ratio(F.col("ftm"), F.col("fta")).alias("ft_pct"),
        ratio(F.col("pts"), 2 * (F.col("fga") + 0.44 * F.col("fta"))).alias("ts_pct"),
    )


def per36_stats(played: DataFrame) -> DataFrame:
    """Points, rebounds and assists per 36 minutes played."""
    t = played.groupBy("player_id", "season").agg(
        F.sum("seconds").cast("bigint").alias("seconds"),
        *[F.sum(m).alias(m) for m in ("pts", "reb", "ast")],
    )
    return t.select(
        "player_id", "season", "seconds",
        *[(F.lit(2160.0) * F.col(m) / F.col("seconds")).alias(f"{m}36") for m in ("pts", "reb", "ast")],
    )


def percentile_ranks(averages: DataFrame) -> DataFrame:
    """Each player's points per game as a percent rank within the season."""
    a = averages.filter(F.col("season").isNotNull() & F.col("ppg").isNotNull())
    # Players are counted by average first, so only distinct averages meet in a window.
    same = a.groupBy("season", "ppg").agg(F.count(F.lit(1)).alias("_same"))
    season = Window.partitionBy("season")
    below = F.sum("_same").over(season.orderBy("ppg")) - F.col("_same")
    others = F.sum("_same").over(season) - 1
    ranks = same.select("season", "ppg", F.when(others > 0, below / others).otherwise(0.0).alias("pct_rank"))
    return a.join(ranks, ["season", "ppg"]).select("season", "player_id", "ppg", "pct_rank")


def team_leaders_season(played: DataFrame) -> DataFrame:
    """Each team's top scorer(s) per season by points scored for that team."""
    p = (
        played.filter(F.col("team_id").isNotNull())
        .groupBy("team_id", "season", "player_id")
        .agg(F.sum("pts").alias("points"))
        .filter(F.col("points").isNotNull())
    )
    w = Window.partitionBy("team_id", "season")
    return p.withColumn("_best", F.max("points").over(w)).filter(F.col("points") == F.col("_best")).drop("_best")


def roster_sizes(final_lines: DataFrame) -> DataFrame:
    """Distinct players each team used per season, and how many played."""
    return final_lines.filter(F.col("team_id").isNotNull()).groupBy("team_id", "season").agg(
        F.countDistinct("player_id").alias("players"),
        F.countDistinct(F.when(F.col("seconds") > 0, F.col("player_id"))).alias("players_played"),
    )


def minutes_played(final_lines: DataFrame) -> DataFrame:
    """Seconds played and games played per player and season."""
    return final_lines.groupBy("player_id", "season").agg(
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("seconds"),
        F.count(F.when(F.col("seconds") > 0, 1)).alias("games_played"),
    )


def team_season_rollup(stat_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Points by team and season with season subtotals and a grand total.

    One ``rollup`` aggregate; ``grouping_id`` tells a subtotal's NULL team
    from a NULL season of the data.
    """
    lines = (
        current_stat_lines(stat_lines, ("pts",), names=False).filter(F.col("team_id").isNotNull())
        .join(final_game_ids(games), "game_id", "left_semi")
    )
    r = lines.rollup("season", "team_id").agg(
        F.sum("pts").alias("points"), F.count(F.lit(1)).alias("line_count"), F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "team").when(F.col("_g") == 1, "season").otherwise("all")
    return r.select(level.alias("rollup_level"), "season", "team_id", "points", "line_count")


def score_tenths() -> Column:
    """Ten times the standard game score of a stat line, as ``score_tenths``.

    Exact integer arithmetic, so lines with the same true score get the same
    number and ties between them stay ties.
    """
    c = {name: F.col(name).cast("bigint") for name in GAME_SCORE_INPUTS}
    tenths = (
        10 * c["pts"] + 4 * c["fgm"] - 7 * c["fga"] - 4 * (c["fta"] - c["ftm"]) + 7 * c["oreb"]
        + 3 * c["dreb"] + 10 * c["stl"] + 7 * c["ast"] + 7 * c["blk"] - 4 * c["pf"] - 10 * c["turnover"]
    )
    return tenths.alias("score_tenths")


def game_scores(played: DataFrame) -> DataFrame:
    """The standard game-score productivity number of every played line, from its ``score_tenths``."""
    return played.select("stat_id", "game_id", "team_id", "player_id", (F.col("score_tenths") / 10.0).alias("game_score"))


def player_of_game(scores: DataFrame) -> DataFrame:
    """The top game score(s) of each game, across both teams. A window per
    game: a game holds one current line per player of its two rosters."""
    s = scores.filter(F.col("game_score").isNotNull())
    best = F.max("game_score").over(Window.partitionBy("game_id"))
    return s.withColumn("_best", best).filter(F.col("game_score") == F.col("_best")).select(
        "game_id", "stat_id", "player_id", "team_id", "game_score"
    )


def player_game_log(played: DataFrame, results: DataFrame) -> DataFrame:
    """Every played line with its game's date, season, opponent, side and
    outcome. Only games with clean results count, and only lines whose team
    is one of the game's sides."""
    r = results.select(
        "game_id", F.col("season").alias("_season"), F.col("game_date").alias("_date"),
        "home_team_id", "visitor_team_id", "home_score", "visitor_score",
    )
    j = played.drop("season", "game_date").join(r, "game_id").filter(
        (F.col("team_id") == F.col("home_team_id")) | (F.col("team_id") == F.col("visitor_team_id"))
    )
    home = F.col("team_id") == F.col("home_team_id")
    own = F.when(home, F.col("home_score")).otherwise(F.col("visitor_score"))
    opp = F.when(home, F.col("visitor_score")).otherwise(F.col("home_score"))
    return j.select(
        "stat_id", "player_id", "game_id", F.col("_season").alias("season"), F.col("_date").alias("game_date"),
        "team_id",
        F.when(home, F.col("visitor_team_id")).otherwise(F.col("home_team_id")).alias("opponent_id"),
        home.alias("home"),
        F.when(own != opp, own > opp).alias("won"),
        F.col("seconds").cast("int").alias("seconds"), "pts", "reb", "ast",
    )


def approx_distinct_players(stat_lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct players per team and season from mergeable HLL
    sketches (lg_k 12: about 1.6% relative error; small counts are exact)."""
    rows = stat_lines.filter(
        F.col("team.id").isNotNull() & F.col("player.id").isNotNull() & F.col("game.season").isNotNull()
    )
    return rows.groupBy(F.col("team.id").alias("team_id"), F.col("game.season").alias("season")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("player.id"), lg_k)).alias("players_estimate")
    )


def approx_points_quantiles(stat_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per current line
    per season; the rank error is at most 1/accuracy of the group."""
    cur = current_stat_lines(stat_lines, ("pts",), names=False).filter(
        F.col("pts").isNotNull() & F.col("season").isNotNull())
    q = cur.groupBy("season").agg(
        F.percentile_approx("pts", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return q.select("season", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def _played_sql(body: str) -> str:
    return f"WITH {CURRENT_GAMES}, {CURRENT_LINES}, {PLAYED}\n{body}"


PLAYER_SEASON_AVERAGES_SQL = _played_sql("""
SELECT player.id AS player_id, game.season AS season, count(*) AS games,
       avg(pts) AS ppg, avg(reb) AS rpg, avg(ast) AS apg, avg(blk) AS bpg
FROM played GROUP BY 1, 2
""")

PLAYER_CAREER_TOTALS_SQL = _played_sql("""
SELECT player.id AS player_id, count(*) AS games, CAST(sum(pts) AS BIGINT) AS points,
       CAST(sum(reb) AS BIGINT) AS rebounds, CAST(sum(ast) AS BIGINT) AS assists, CAST(sum(blk) AS BIGINT) AS blocks,
       min(game.season) AS first_season, max(game.season) AS last_season, count(DISTINCT team.id) AS teams
FROM played GROUP BY 1
""")

SEASON_LEADERS_SQL = _played_sql("""
, t AS (SELECT game.season AS season, player.id AS player_id, sum(pts) AS pts, sum(reb) AS reb,
               sum(ast) AS ast, sum(blk) AS blk FROM played WHERE game.season IS NOT NULL GROUP BY 1, 2),
l AS (SELECT season, player_id, 'pts' AS metric, pts AS value FROM t UNION ALL
      SELECT season, player_id, 'reb', reb FROM t UNION ALL
      SELECT season, player_id, 'ast', ast FROM t UNION ALL
      SELECT season, player_id, 'blk', blk FROM t),
r AS (SELECT *, rank() OVER (PARTITION BY season, metric ORDER BY value DESC) AS rank FROM l WHERE value IS NOT NULL)
SELECT season, metric, player_id, CAST(rank AS INTEGER) AS rank, CAST(value AS BIGINT) AS value FROM r WHERE rank <= 10
""")

DOUBLE_DOUBLES_SQL = _played_sql("""
, c AS (SELECT player.id AS player_id, game.season AS season,
        coalesce(pts >= 10, false)::INT + coalesce(reb >= 10, false)::INT + coalesce(ast >= 10, false)::INT
        + coalesce(stl >= 10, false)::INT + coalesce(blk >= 10, false)::INT AS n FROM played)
SELECT player_id, season, count(*) FILTER (WHERE n >= 2) AS double_doubles,
       count(*) FILTER (WHERE n >= 3) AS triple_doubles
FROM c GROUP BY 1, 2
""")

SHOOTING_SPLITS_SQL = _played_sql("""
, t AS (SELECT player.id AS player_id, game.season AS season,
        CAST(coalesce(sum(fgm), 0) AS BIGINT) AS fgm, CAST(coalesce(sum(fga), 0) AS BIGINT) AS fga,
        CAST(coalesce(sum(fg3m), 0) AS BIGINT) AS fg3m, CAST(coalesce(sum(fg3a), 0) AS BIGINT) AS fg3a,
        CAST(coalesce(sum(ftm), 0) AS BIGINT) AS ftm, CAST(coalesce(sum(fta), 0) AS BIGINT) AS fta,
        CAST(coalesce(sum(pts), 0) AS BIGINT) AS pts FROM played GROUP BY 1, 2)
SELECT *, CASE WHEN fga <> 0 THEN fgm / fga END AS fg_pct, CASE WHEN fg3a <> 0 THEN fg3m / fg3a END AS fg3_pct,
       CASE WHEN fta <> 0 THEN ftm / fta END AS ft_pct,
       CASE WHEN fga + 0.44 * fta <> 0 THEN pts / (2 * (fga + 0.44 * fta)) END AS ts_pct
FROM t
""")

PER36_STATS_SQL = _played_sql("""
SELECT player.id AS player_id, game.season AS season, CAST(sum(seconds) AS BIGINT) AS seconds,
       2160.0 * sum(pts) / sum(seconds) AS pts36, 2160.0 * sum(reb) / sum(seconds) AS reb36,
       2160.0 * sum(ast) / sum(seconds) AS ast36
FROM played GROUP BY 1, 2
""")

PERCENTILE_RANKS_SQL = _played_sql("""
, a AS (SELECT player.id AS player_id, game.season AS season, avg(pts) AS ppg FROM played GROUP BY 1, 2)
SELECT season, player_id, ppg, percent_rank() OVER (PARTITION BY season ORDER BY ppg) AS pct_rank
FROM a WHERE season IS NOT NULL AND ppg IS NOT NULL
""")

TEAM_LEADERS_SEASON_SQL = _played_sql("""
, p AS (SELECT team.id AS team_id, game.season AS season, player.id AS player_id, sum(pts) AS points
        FROM played WHERE team.id IS NOT NULL GROUP BY 1, 2, 3)
SELECT team_id, season, player_id, CAST(points AS BIGINT) AS points FROM p
WHERE points IS NOT NULL
QUALIFY points = max(points) OVER (PARTITION BY team_id, season)
""")

ROSTER_SIZES_SQL = _played_sql("""
SELECT team.id AS team_id, game.season AS season, count(DISTINCT player.id) AS players,
       count(DISTINCT CASE WHEN seconds > 0 THEN player.id END) AS players_played
FROM final_lines WHERE team.id IS NOT NULL GROUP BY 1, 2
""")

MINUTES_PLAYED_SQL = _played_sql("""
SELECT player.id AS player_id, game.season AS season, CAST(coalesce(sum(seconds), 0) AS BIGINT) AS seconds,
       count(*) FILTER (WHERE seconds > 0) AS games_played
FROM final_lines GROUP BY 1, 2
""")

TEAM_SEASON_ROLLUP_SQL = f"""
WITH {CURRENT_GAMES}, {CURRENT_LINES},
l AS (SELECT * FROM cur_lines WHERE team.id IS NOT NULL
      AND game.id IN (SELECT id FROM cur_games WHERE status = 'Final'))
SELECT CASE grouping(game.season, team.id) WHEN 0 THEN 'team' WHEN 1 THEN 'season' ELSE 'all' END AS rollup_level,
       game.season AS season, team.id AS team_id, CAST(sum(pts) AS BIGINT) AS points, count(*) AS line_count
FROM l GROUP BY ROLLUP (game.season, team.id)
"""

GAME_SCORES_SQL = _played_sql("""
SELECT id AS stat_id, game.id AS game_id, team.id AS team_id, player.id AS player_id,
       CAST(pts + 0.4 * fgm - 0.7 * fga - 0.4 * (fta - ftm) + 0.7 * oreb + 0.3 * dreb + stl + 0.7 * ast
            + 0.7 * blk - 0.4 * pf - turnover AS DOUBLE) AS game_score
FROM played
""")

PLAYER_OF_GAME_SQL = f"""
WITH s AS ({GAME_SCORES_SQL})
SELECT game_id, stat_id, player_id, team_id, game_score FROM s WHERE game_score IS NOT NULL
QUALIFY game_score = max(game_score) OVER (PARTITION BY game_id)
"""

PLAYER_GAME_LOG_SQL = f"""
WITH {CURRENT_GAMES}, {CURRENT_LINES}, {PLAYED}, {GAME_RESULTS}
SELECT p.id AS stat_id, p.player.id AS player_id, r.game_id, r.season, r.game_date, p.team.id AS team_id,
       CASE WHEN p.team.id = r.home_team_id THEN r.visitor_team_id ELSE r.home_team_id END AS opponent_id,
       p.team.id = r.home_team_id AS home,
       CASE WHEN r.home_score <> r.visitor_score THEN
         CASE WHEN p.team.id = r.home_team_id THEN r.home_score > r.visitor_score
              ELSE r.visitor_score > r.home_score END END AS won,
       CAST(p.seconds AS INTEGER) AS seconds, p.pts, p.reb, p.ast
FROM played p JOIN results r ON r.game_id = p.game.id
WHERE p.team.id = r.home_team_id OR p.team.id = r.visitor_team_id
"""


POSSESSION_INPUTS = ("pts", "fga", "oreb", "turnover", "fta")


def team_efficiency(final_lines: DataFrame, results: DataFrame) -> DataFrame:
    """Per team and season: estimated possessions (fga - oreb + turnover +
    0.44 * fta, NULLs as 0), points scored and allowed, and offensive,
    defensive and net ratings per 100 possessions.

    Only lines of games with a clean result and a team on one of the game's
    sides count; each team-game is reduced first, then the opponent's side of
    the same game is joined on (game, opponent), one row per side.
    """
    def c(m: str):
        return F.coalesce(F.col(m), F.lit(0))

    sides = results.filter(F.col("season").isNotNull()).select(
        "game_id", "season",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("visitor_team_id").alias("opponent_id")),
            F.struct(F.col("visitor_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id")),
        )),
    )
    per_game = final_lines.groupBy("game_id", "team_id").agg(
        F.sum(c("pts")).alias("points"),
        F.sum(c("fga") - c("oreb") + c("turnover") + 0.44 * c("fta")).alias("poss"),
    )
    mine = sides.join(per_game, ["game_id", "team_id"])
    theirs = per_game.select("game_id", F.col("team_id").alias("opponent_id"),
                             F.col("points").alias("opp_points"), F.col("poss").alias("opp_poss"))
    both = mine.join(theirs, ["game_id", "opponent_id"])
    t = both.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("poss").alias("possessions"), F.sum("points").alias("points"),
        F.sum("opp_poss").alias("opp_possessions"), F.sum("opp_points").alias("points_allowed"),
    )
    off = F.when(F.col("possessions") > 0, 100.0 * F.col("points") / F.col("possessions"))
    de = F.when(F.col("opp_possessions") > 0, 100.0 * F.col("points_allowed") / F.col("opp_possessions"))
    return t.select(
        "team_id", "season", "games", "possessions", "points", "points_allowed",
        off.alias("off_rating"), de.alias("def_rating"), (off - de).alias("net_rating"),
    )


TEAM_EFFICIENCY_SQL = f"""
WITH {CURRENT_GAMES}, {CURRENT_LINES}, {FINAL_LINES},
{GAME_RESULTS},
sides AS (
  SELECT game_id, season, home_team_id AS team_id, visitor_team_id AS opponent_id FROM results WHERE season IS NOT NULL
  UNION ALL
  SELECT game_id, season, visitor_team_id, home_team_id FROM results WHERE season IS NOT NULL),
per_game AS (
  SELECT game.id AS game_id, team.id AS team_id, sum(coalesce(pts, 0)) AS points,
         sum(coalesce(fga, 0) - coalesce(oreb, 0) + coalesce(turnover, 0) + 0.44 * coalesce(fta, 0)) AS poss
  FROM final_lines GROUP BY 1, 2),
t AS (
  SELECT s.team_id, s.season, count(*) AS games, sum(m.poss) AS possessions, CAST(sum(m.points) AS BIGINT) AS points,
         sum(o.poss) AS opp_possessions, CAST(sum(o.points) AS BIGINT) AS points_allowed
  FROM sides s JOIN per_game m ON m.game_id = s.game_id AND m.team_id = s.team_id
  JOIN per_game o ON o.game_id = s.game_id AND o.team_id = s.opponent_id
  GROUP BY 1, 2)
SELECT team_id, season, games, CAST(possessions AS DOUBLE) AS possessions, points, points_allowed,
       CASE WHEN possessions > 0 THEN 100.0 * points / possessions END AS off_rating,
       CASE WHEN opp_possessions > 0 THEN 100.0 * points_allowed / opp_possessions END AS def_rating,
       CASE WHEN possessions > 0 THEN 100.0 * points / possessions END
         - CASE WHEN opp_possessions > 0 THEN 100.0 * points_allowed / opp_possessions END AS net_rating
FROM t
"""
