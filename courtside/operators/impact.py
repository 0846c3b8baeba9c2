"""Players' effect on the score margin, allowing for everyone else on the floor."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GAME_SECONDS = 2880
PENALTY = 100.0


def floor_shares(results: DataFrame, played: DataFrame) -> DataFrame:
    """(game_id, margin, player_id, share): the player's part of the game, negative for visitors."""
    sides = results.filter("home_team_id != visitor_team_id").select(
        "game_id", "home_team_id", "visitor_team_id", (F.col("home_score") - F.col("visitor_score")).alias("margin")
    )
    seconds = F.when(F.col("team_id") == F.col("home_team_id"), F.col("seconds")).when(F.col("team_id") == F.col("visitor_team_id"), -F.col("seconds"))
    lines = played.select("game_id", "team_id", "player_id", "seconds").join(sides, "game_id").withColumn("seconds", seconds)
    return lines.filter("seconds IS NOT NULL").groupBy("game_id", "margin", "player_id").agg((F.sum("seconds") / GAME_SECONDS).alias("share"))


def numbered_players(shares: DataFrame) -> DataFrame:
    """(player_id, games, place): one row, and one coefficient of the model, per player."""
    players = shares.groupBy("player_id").agg(F.count("*").alias("games"))
    return players.withColumn("place", F.row_number().over(Window.orderBy("player_id")) - 1)


def player_impact(shares: DataFrame, players: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Ridge regression of the margin on everyone's share of the game and one home advantage.

    The penalty enters as one more row per player, which asks for an impact of 0 with a weight of
    ``penalty``; the home advantage has none. Games stay spread over the tasks; only the
    coefficients, one per player, are held in one place. Both inputs are read several times, so pass stored ones.
    """
    size = players.count() + 1
    if size == 1:
        return players.select("player_id", "games", F.lit(0.0).alias("impact"))
    vector = F.udf(lambda entries: Vectors.sparse(size, [(e.place, e.share) for e in entries]), VectorUDT())
    entry = F.struct("place", "share")
    home = F.struct(F.lit(size - 1).alias("place"), F.lit(1.0).alias("share"))
    games = shares.join(players, "player_id").groupBy("game_id", "margin").agg(F.collect_list(entry).alias("entries")).select(
        F.col("margin").cast("double").alias("label"), F.array_append("entries", home).alias("entries")
    )
    pulls = players.select(F.lit(0.0).alias("label"), F.array(F.struct("place", F.lit(penalty**0.5).alias("share"))).alias("entries"))
    rows = games.union(pulls).select("label", vector("entries").alias("features"))
    model = LinearRegression(fitIntercept=False, solver="l-bfgs", tol=1e-14, maxIter=1000).fit(rows)
    impacts = shares.sparkSession.createDataFrame(list(enumerate(model.coefficients.toArray().tolist())), "place int, impact double")
    return players.join(impacts, "place").select("player_id", "games", "impact")
