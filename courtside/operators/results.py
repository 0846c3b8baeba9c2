"""Game results and team records: standings, head-to-head, splits, form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.sql_text import CURRENT_GAMES, GAME_RESULTS
from courtside.operators.games import current_game_facts


def game_results(games: DataFrame) -> DataFrame:
    """One clean row per finished game: teams, scores, winner, margin and
    overtime periods. Games with a team id or score that is not an integer
    are left out."""
    g = current_game_facts(games).filter(
        F.col("is_final")
        & F.col("home_team_id").isNotNull() & F.col("visitor_team_id").isNotNull()
        & F.col("home_score").isNotNull() & F.col("visitor_score").isNotNull()
    )
    h, v = F.col("home_score"), F.col("visitor_score")
    return g.select(
        "game_id", "season", "game_date", "postseason", "home_team_id", "visitor_team_id",
        "home_score", "visitor_score",
        F.when(h > v, F.col("home_team_id")).when(v > h, F.col("visitor_team_id")).alias("winner_team_id"),
        F.abs(h - v).alias("margin"),
        F.greatest(F.col("period") - 4, F.lit(0)).alias("overtime_periods"),
    )


def team_sides(results: DataFrame) -> DataFrame:
    """Each game result from both teams' points of view: one row per side
    with the team, opponent, own and opponent scores and whether it won."""
    def side(me: str, other: str, home: bool) -> Column:
        return F.struct(
            F.col(f"{me}_team_id").alias("team_id"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.lit(home).alias("home"),
            F.col(f"{me}_score").alias("points"),
            F.col(f"{other}_score").alias("opp_points"),
        )
    return results.select(
        "game_id", "season", "game_date", "postseason",
        F.inline(F.array(side("home", "visitor", True), side("visitor", "home", False))),
    ).withColumn("won", F.col("points") > F.col("opp_points")).withColumn(
        "lost", F.col("points") < F.col("opp_points")
    )


def team_standings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season standings per season and conference: wins, losses,
    win percentage, conference rank and games behind."""
    rec = (
        team_sides(results.filter((F.col("postseason") == F.lit(False)) & F.col("season").isNotNull()
                                  & F.col("winner_team_id").isNotNull()))
        .groupBy("team_id", "season")
        .agg(F.count(F.when(F.col("won"), 1)).alias("wins"), F.count(F.when(F.col("lost"), 1)).alias("losses"))
    )
    conf = teams.filter(F.col("conference").isNotNull()).select(F.col("id").alias("team_id"), "conference")
    rec = rec.join(conf, "team_id").withColumn("win_pct", F.col("wins") / (F.col("wins") + F.col("losses")))
    w = Window.partitionBy("season", "conference")
    return rec.select(
        "team_id", "season", "conference", "wins", "losses", "win_pct",
        F.rank().over(w.orderBy(F.col("win_pct").desc())).alias("conference_rank"),
        ((F.max(F.col("wins") - F.col("losses")).over(w) - (F.col("wins") - F.col("losses"))) / 2.0)
        .alias("games_behind"),
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Season records between every pair of teams that met."""
    lo = F.least("home_team_id", "visitor_team_id")
    hi = F.greatest("home_team_id", "visitor_team_id")
    a_home = F.col("home_team_id") == lo
    a_pts = F.when(a_home, F.col("home_score")).otherwise(F.col("visitor_score"))
    b_pts = F.when(a_home, F.col("visitor_score")).otherwise(F.col("home_score"))
    return (
        results.select("season", lo.alias("team_a"), hi.alias("team_b"), a_pts.alias("a"), b_pts.alias("b"))
        .groupBy("season", "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("a") > F.col("b"), 1)).alias("a_wins"),
            F.count(F.when(F.col("b") > F.col("a"), 1)).alias("b_wins"),
            F.sum("a").alias("a_points"),
            F.sum("b").alias("b_points"),
        )
    )


def home_away_splits(results: DataFrame) -> DataFrame:
    """Each team's home and away records and scoring averages per season."""
    s = team_sides(results.filter(F.col("season").isNotNull()))
    home, away = F.col("home"), ~F.col("home")
    return s.groupBy("team_id", "season").agg(
        F.count(F.when(home, 1)).alias("home_games"),
        F.count(F.when(home & F.col("won"), 1)).alias("home_wins"),
        F.count(F.when(away, 1)).alias("away_games"),
        F.count(F.when(away & F.col("won"), 1)).alias("away_wins"),
        F.avg(F.when(home, F.col("points"))).alias("home_avg_points"),
        F.avg(F.when(away, F.col("points"))).alias("away_avg_points"),
    )


def _season_sequence(results: DataFrame) -> DataFrame:
    return team_sides(results.filter(F.col("season").isNotNull() & F.col("game_date").isNotNull()))


def team_rolling_form(results: DataFrame) -> DataFrame:
    """Before each game, how many of the team's previous ten games that
    season it won. A window over each team-season, which holds at most one
    season's schedule."""
    w = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id").rowsBetween(-10, -1)
    s = _season_sequence(results)
    return s.select(
        "team_id", "game_id", "season", "game_date",
        F.count(F.lit(1)).over(w).cast("int").alias("prior_games"),
        F.coalesce(F.sum(F.col("won").cast("int")).over(w), F.lit(0)).cast("int").alias("prior_wins"),
    )


def rest_days(results: DataFrame) -> DataFrame:
    """Days of rest before each team game, and back-to-back second nights."""
    w = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id")
    s = _season_sequence(results)
    days = F.datediff(F.col("game_date"), F.lag("game_date").over(w))
    return s.select("team_id", "game_id", "season", "game_date", days.alias("days_rest")).withColumn(
        "back_to_back", F.when(F.col("days_rest").isNotNull(), F.col("days_rest") == 1)
    )


def _results_sql(body: str) -> str:
    return f"WITH {CURRENT_GAMES}, {GAME_RESULTS}\n{body}"


GAME_RESULTS_SQL = _results_sql("""
SELECT game_id, season, game_date, postseason, home_team_id, visitor_team_id, home_score, visitor_score,
       CASE WHEN home_score > visitor_score THEN home_team_id WHEN visitor_score > home_score THEN visitor_team_id END
         AS winner_team_id,
       abs(home_score - visitor_score) AS margin, greatest(period - 4, 0) AS overtime_periods
FROM results
""")

_SIDES_SQL = """sides AS (
  SELECT game_id, season, game_date, postseason, home_team_id AS team_id, true AS home,
         home_score AS points, visitor_score AS opp FROM results
  UNION ALL
  SELECT game_id, season, game_date, postseason, visitor_team_id, false, visitor_score, home_score FROM results)"""

TEAM_STANDINGS_SQL = _results_sql(f""", {_SIDES_SQL},
rec AS (
  SELECT team_id, season, count(*) FILTER (WHERE points > opp) AS wins, count(*) FILTER (WHERE points < opp) AS losses
  FROM sides WHERE NOT postseason AND season IS NOT NULL AND points <> opp GROUP BY 1, 2),
c AS (SELECT r.*, t.conference, wins / (wins + losses) AS win_pct FROM rec r JOIN teams t ON t.id = r.team_id
      WHERE t.conference IS NOT NULL)
SELECT team_id, season, conference, wins, losses, win_pct,
       CAST(rank() OVER (PARTITION BY season, conference ORDER BY win_pct DESC) AS INTEGER) AS conference_rank,
       (max(wins - losses) OVER (PARTITION BY season, conference) - (wins - losses)) / 2.0 AS games_behind
FROM c
""")

HEAD_TO_HEAD_SQL = _results_sql("""
, p AS (
  SELECT season, least(home_team_id, visitor_team_id) AS team_a, greatest(home_team_id, visitor_team_id) AS team_b,
         CASE WHEN home_team_id < visitor_team_id THEN home_score ELSE visitor_score END AS a,
         CASE WHEN home_team_id < visitor_team_id THEN visitor_score ELSE home_score END AS b
  FROM results)
SELECT season, team_a, team_b, count(*) AS games, count(*) FILTER (WHERE a > b) AS a_wins,
       count(*) FILTER (WHERE b > a) AS b_wins, CAST(sum(a) AS BIGINT) AS a_points, CAST(sum(b) AS BIGINT) AS b_points
FROM p GROUP BY 1, 2, 3
""")

HOME_AWAY_SPLITS_SQL = _results_sql(f""", {_SIDES_SQL}
SELECT team_id, season,
       count(*) FILTER (WHERE home) AS home_games, count(*) FILTER (WHERE home AND points > opp) AS home_wins,
       count(*) FILTER (WHERE NOT home) AS away_games, count(*) FILTER (WHERE NOT home AND points > opp) AS away_wins,
       avg(points) FILTER (WHERE home) AS home_avg_points, avg(points) FILTER (WHERE NOT home) AS away_avg_points
FROM sides WHERE season IS NOT NULL GROUP BY 1, 2
""")

TEAM_ROLLING_FORM_SQL = _results_sql(f""", {_SIDES_SQL}
SELECT team_id, game_id, season, game_date,
  CAST(count(*) OVER w AS INTEGER) AS prior_games,
  CAST(coalesce(sum(CASE WHEN points > opp THEN 1 ELSE 0 END) OVER w, 0) AS INTEGER) AS prior_wins
FROM sides WHERE season IS NOT NULL AND game_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
""")

REST_DAYS_SQL = _results_sql(f""", {_SIDES_SQL},
d AS (
  SELECT team_id, game_id, season, game_date,
         CAST(game_date - lag(game_date) OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) AS INTEGER)
           AS days_rest
  FROM sides WHERE season IS NOT NULL AND game_date IS NOT NULL)
SELECT *, CASE WHEN days_rest IS NOT NULL THEN days_rest = 1 END AS back_to_back FROM d
""")


def home_court_advantage(results: DataFrame) -> DataFrame:
    """Per season and phase (regular season or postseason): games, home
    wins, the home teams' win share and their average scoring margin."""
    g = results.filter(F.col("season").isNotNull() & F.col("postseason").isNotNull())
    margin = (F.col("home_score") - F.col("visitor_score")).cast("double")
    return g.groupBy("season", "postseason").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("home_score") > F.col("visitor_score"), 1)).alias("home_wins"),
        (F.count(F.when(F.col("home_score") > F.col("visitor_score"), 1)) / F.count(F.lit(1))).alias("home_win_pct"),
        F.avg(margin).alias("avg_home_margin"),
    )


HOME_COURT_ADVANTAGE_SQL = _results_sql("""
SELECT season, postseason, count(*) AS games, count(*) FILTER (WHERE home_score > visitor_score) AS home_wins,
       count(*) FILTER (WHERE home_score > visitor_score) / count(*) AS home_win_pct,
       avg(CAST(home_score - visitor_score AS DOUBLE)) AS avg_home_margin
FROM results WHERE season IS NOT NULL AND postseason IS NOT NULL
GROUP BY 1, 2
""")
