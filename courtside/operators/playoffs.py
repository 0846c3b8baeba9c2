"""Chances of a playoff place, by playing out the rest of the schedule many times."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.games import current_games

TRIALS = 40_000  # an estimate's standard error is at most 0.0025
BLOCKS = 16  # trials are shared out over this many tasks a conference


def schedule(games: DataFrame, season: int, day: str) -> DataFrame:
    """The season's regular games, marked as played before ``day`` or open from then on."""
    before = F.col("game_date") < F.lit(day).cast("date")
    scores = F.col("home_score") != F.col("visitor_score")
    return current_games(games).filter(
        (F.col("season") == season) & ~F.col("postseason") & F.col("game_date").isNotNull() & (F.col("home_team_id") != F.col("visitor_team_id"))
    ).withColumns({
        "played": F.coalesce(before & (F.col("status") == "Final") & scores, F.lit(False)),
        "open": ~before & ~F.col("status").eqNullSafe("Postponed"),
        "home_won": F.col("home_score") > F.col("visitor_score"),
    })


def _trials(places: int, trials: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def play_out(sides: pd.DataFrame) -> pd.DataFrame:
        """Plays a conference's open games ``trials`` times. Both sides of a game draw from its own seed."""
        teams, shares = [], []
        for team, rows in sides.groupby("team_id"):
            won = np.full(trials, rows["wins"].iloc[0], dtype=np.int64)
            for seed, home, chance in rows.loc[rows["open"], ["seed", "home", "home_chance"]].itertuples(index=False):
                won += (np.random.default_rng(seed).random(trials) < chance) == home
            teams.append(team)
            shares.append(won / max(rows["decided"].iloc[0] + rows["open"].sum(), 1))
        table = np.array(shares)
        last_in = np.sort(table, axis=0)[-min(places, len(teams))]
        return pd.DataFrame({"team_id": teams, "qualified": (table >= last_in).sum(axis=1)})
    return play_out


def playoff_odds(games: DataFrame, teams: DataFrame, season: int = 2024, day: str = "2025-01-15", places: int = 8,
                 trials: int = TRIALS) -> DataFrame:
    """Each team's record before ``day``, expected wins and chance of one of its conference's places.

    A team's strength is (wins + 1) / (losses + 1), and the home side wins an open game with its
    share of both strengths. Teams with equal shares of games won at the last place all
    qualify. A task gets one conference's schedule of one season, a few hundred rows.
    """
    def side(me: str, home: bool) -> Column:
        return F.struct(F.col(f"{me}_team_id").alias("team_id"), F.lit(home).alias("home"))

    sides = schedule(games, season, day).select("*", F.inline(F.array(side("home", True), side("visitor", False))))
    won = F.col("played") & (F.col("home_won") == F.col("home"))
    records = sides.groupBy("team_id").agg(F.count_if(won).alias("wins"), F.count_if(F.col("played") & ~won).alias("losses"))
    strength = (F.col("wins") + 1) / (F.col("losses") + 1)
    strengths = {s: records.select(F.col("team_id").alias(f"{s}_team_id"), strength.alias(s)) for s in ("home", "visitor")}
    located = records.join(teams.filter("conference IS NOT NULL").select(F.col("id").alias("team_id"), "conference"), "team_id")
    chances = (
        sides.select("game_id", "open", "home_team_id", "visitor_team_id", "team_id", F.col("home").alias("at_home"))
        .join(strengths["home"], "home_team_id").join(strengths["visitor"], "visitor_team_id")
        .withColumn("home_chance", F.col("home") / (F.col("home") + F.col("visitor")))
        .select("game_id", "open", "team_id", F.col("at_home").alias("home"), "home_chance")
        .join(located, "team_id")
    )
    blocks = chances.withColumn("decided", F.col("wins") + F.col("losses")).withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))))
    seeded = blocks.withColumn("seed", F.shiftrightunsigned(F.xxhash64("game_id", "block"), 1))
    size = -(-trials // BLOCKS)
    qualified = seeded.groupBy("conference", "block").applyInPandas(_trials(places, size), "team_id int, qualified long")
    odds = qualified.groupBy("team_id").agg((F.sum("qualified") / (size * BLOCKS)).alias("odds"))
    chance = F.when(F.col("home"), F.col("home_chance")).otherwise(1 - F.col("home_chance"))
    expected = chances.groupBy("team_id").agg(F.sum(F.when(F.col("open"), chance).otherwise(0.0)).alias("to_come"))
    return located.join(expected, "team_id").join(odds, "team_id").select(
        "team_id", "conference", "wins", "losses", (F.col("wins") + F.col("to_come")).alias("expected_wins"), "odds"
    )
