"""Team ratings: Elo replay, Massey least squares and PageRank of wins.

Massey and PageRank reduce a season to a team-by-team summary with Spark
aggregates (the normal equations, the weighted loss graph) whose size is
bounded by the number of teams squared, however many games were played; only
that summary reaches Python, one season per group. Elo is a sequential
recurrence over all games in date order, so it runs as one ordered pass over
one compact row per finished game (five numbers); everything before and
after it is distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elo parameters: every team starts at 1500, a home edge of 100 rating
# points, an update factor of 20 and the usual 400-point logistic scale.
ELO_START = 1500.0
ELO_HOME_EDGE = 100.0
ELO_K = 20.0
ELO_SCALE = 400.0

# PageRank damping: the share of credit that follows the loss edges.
DAMPING = 0.85

REPLAY_SCHEMA = (
    "game_id long, day int, home_team_id int, visitor_team_id int, "
    "home_elo_day double, visitor_elo_day double, home_elo_after double, visitor_elo_after double"
)


def elo_inputs(results: DataFrame) -> DataFrame:
    """The compact replay rows: one per finished game with a valid date."""
    return results.filter(F.col("game_date").isNotNull()).select(
        "game_id",
        F.unix_date("game_date").alias("day"),
        "home_team_id",
        "visitor_team_id",
        F.when(F.col("home_score") > F.col("visitor_score"), 1.0)
        .when(F.col("home_score") < F.col("visitor_score"), 0.0)
        .otherwise(0.5)
        .alias("s"),
    )


def elo_expected(home_rating, visitor_rating):
    """Expected home score of the Elo model, home edge included."""
    return 1.0 / (1.0 + 10.0 ** ((visitor_rating - home_rating - ELO_HOME_EDGE) / ELO_SCALE))


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["day", "game_id"], kind="mergesort").reset_index(drop=True)
    ratings: dict[int, float] = {}
    day_start: dict[int, float] = {}
    current_day = None
    n = len(pdf)
    out = np.empty((n, 4))
    cols = zip(pdf["day"].to_numpy(), pdf["home_team_id"].to_numpy(),
               pdf["visitor_team_id"].to_numpy(), pdf["s"].to_numpy())
    for i, (day, h, v, s) in enumerate(cols):
        if day != current_day:
            current_day, day_start = day, {}
        rh = ratings.get(h, ELO_START)
        rv = ratings.get(v, ELO_START)
        delta = ELO_K * (s - elo_expected(rh, rv))
        ratings[h], ratings[v] = rh + delta, rv - delta
        # The ratings as they stood before any game of the day: what was known
        # before tip-off, for models that must not look at the same day.
        out[i] = (day_start.setdefault(h, rh), day_start.setdefault(v, rv), rh + delta, rv - delta)
    return pd.DataFrame({
        "game_id": pdf["game_id"], "day": pdf["day"],
        "home_team_id": pdf["home_team_id"], "visitor_team_id": pdf["visitor_team_id"],
        "home_elo_day": out[:, 0], "visitor_elo_day": out[:, 1],
        "home_elo_after": out[:, 2], "visitor_elo_after": out[:, 3],
    })


def elo_replay(results: DataFrame) -> DataFrame:
    """Replay every finished game in order of date then game id with the
    fixed Elo update. One row per game with both teams' ratings at the start
    of the game day and after the game."""
    return elo_inputs(results).groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda key, pdf: _replay(pdf), REPLAY_SCHEMA
    )


def elo_ratings(results: DataFrame) -> DataFrame:
    """Each team's number of games and its rating after its last game."""
    replay = elo_replay(results)
    sides = replay.select(
        "day", "game_id",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_elo_after").alias("rating")),
            F.struct(F.col("visitor_team_id").alias("team_id"), F.col("visitor_elo_after").alias("rating")),
        )),
    )
    return sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.max_by("rating", F.struct("day", "game_id")).alias("rating"),
    )


def _solve_massey(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = np.unique(np.concatenate([pdf["a"].to_numpy(), pdf["b"].to_numpy()]))
    idx = {t: i for i, t in enumerate(teams)}
    m = np.zeros((len(teams), len(teams)))
    rhs = np.zeros(len(teams))
    for a, b, w, y in zip(pdf["a"], pdf["b"], pdf["w"], pdf["y"]):
        i, j = idx[a], idx[b]
        if i == j:
            m[i, i] += w
            rhs[i] += y
        else:
            m[i, j] += w
    # The minimum-norm solution is orthogonal to the Laplacian's null space,
    # the indicator vectors of connected groups: ratings sum to 0 in each group.
    r = np.linalg.pinv(m) @ rhs
    return pd.DataFrame({"season": pdf["season"].iloc[0], "team_id": teams, "rating": r})


def massey_ratings(results: DataFrame) -> DataFrame:
    """Per season, least-squares ratings that best explain every margin.

    Spark aggregates the normal equations L r = b, where L is the graph
    Laplacian of games played (diagonal: games per team; off-diagonal: minus
    games between two teams) and b the summed margins per team; a season
    summary has at most teams-squared entries.
    """
    g = results.filter(F.col("season").isNotNull()).select(
        "season", F.col("home_team_id").alias("h"), F.col("visitor_team_id").alias("v"),
        (F.col("home_score") - F.col("visitor_score")).cast("double").alias("m"),
    )
    entries = g.select(
        "season",
        F.inline(F.array(
            F.struct(F.col("h").alias("a"), F.col("h").alias("b"), F.lit(1.0).alias("w"), F.col("m").alias("y")),
            F.struct(F.col("v").alias("a"), F.col("v").alias("b"), F.lit(1.0).alias("w"), (-F.col("m")).alias("y")),
            F.struct(F.col("h").alias("a"), F.col("v").alias("b"), F.lit(-1.0).alias("w"), F.lit(0.0).alias("y")),
            F.struct(F.col("v").alias("a"), F.col("h").alias("b"), F.lit(-1.0).alias("w"), F.lit(0.0).alias("y")),
        )),
    ).groupBy("season", "a", "b").agg(F.sum("w").alias("w"), F.sum("y").alias("y"))
    return entries.groupBy("season").applyInPandas(_solve_massey, "season int, team_id int, rating double")


def _solve_pagerank(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = np.unique(np.concatenate([pdf["loser"].to_numpy(), pdf["winner"].to_numpy()]))
    n = len(teams)
    idx = {t: i for i, t in enumerate(teams)}
    w = np.zeros((n, n))
    for lo, wi, c in zip(pdf["loser"], pdf["winner"], pdf["w"]):
        w[idx[lo], idx[wi]] += c
    losses = w.sum(axis=1)
    # Column-stochastic transition: a team passes its credit to the teams
    # that beat it in proportion to those losses; a team without losses
    # spreads it evenly.
    t = np.where(losses[:, None] > 0, w / np.where(losses > 0, losses, 1)[:, None], 1.0 / n).T
    p = np.linalg.solve(np.eye(n) - DAMPING * t, np.full(n, (1 - DAMPING) / n))
    return pd.DataFrame({"season": pdf["season"].iloc[0], "team_id": teams, "score": p / p.sum()})


def win_graph_pagerank(results: DataFrame) -> DataFrame:
    """Per season, PageRank over the graph where each loss passes credit to
    the winner, solved exactly from the season's weighted loss edges."""
    edges = (
        results.filter(F.col("season").isNotNull() & F.col("winner_team_id").isNotNull())
        .select(
            "season",
            F.col("winner_team_id").alias("winner"),
            F.when(F.col("winner_team_id") == F.col("home_team_id"), F.col("visitor_team_id"))
            .otherwise(F.col("home_team_id")).alias("loser"),
        )
        .groupBy("season", "loser", "winner")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return edges.groupBy("season").applyInPandas(_solve_pagerank, "season int, team_id int, score double")
