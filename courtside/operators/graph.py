"""The teammate graph: players linked when they played for the same team in
the same game.

The graph is kept bipartite (player - team-game) instead of materializing
player pairs, so a team-game of n players costs n edges, not n squared.
Iterative algorithms cut their lineage with reliable checkpoints in the
cluster's checkpoint folder after every round, so a lost executor costs one
round, and iterate until nothing changes, with no cap on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TG = ["game_id", "team_id"]


def teammate_edges(played: DataFrame) -> DataFrame:
    """Distinct (player, team-game) memberships of played lines."""
    return played.filter(F.col("team_id").isNotNull()).select("player_id", *TG).distinct()


def _min_label_round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    tg = edges.join(labels, "player_id").groupBy(*TG).agg(F.min("label").alias("label"))
    spread = edges.join(tg, TG).groupBy("player_id").agg(F.min("label").alias("label"))
    # Pointer jumping: a label is itself a player of the same component, so
    # its own label is a valid, smaller-or-equal label; chains halve per round.
    hop = spread.select(F.col("player_id").alias("_via"), F.col("label").alias("_via_label"))
    return (
        spread.join(hop, spread["label"] == hop["_via"], "left")
        .select("player_id", F.least("label", F.coalesce("_via_label", "label")).alias("label"))
    )


def teammate_components(played: DataFrame) -> DataFrame:
    """Connected components of the teammate graph; each player's
    ``component_id`` is the smallest player id of its component."""
    edges = teammate_edges(played).checkpoint()
    labels = edges.select("player_id").distinct().withColumn("label", F.col("player_id")).checkpoint()
    while True:
        nxt = _min_label_round(edges, labels).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "player_id").filter(
            F.col("label") < F.col("_old")
        )
        done = changed.isEmpty()
        labels = nxt
        if done:
            break
    return labels.select("player_id", F.col("label").alias("component_id"))


def teammate_distances(played: DataFrame, team_id: int = 14) -> DataFrame:
    """Fewest teammate links from the smallest player id with a played line
    for ``team_id`` to every reachable player (breadth-first search)."""
    edges = teammate_edges(played).checkpoint()
    source = edges.filter(F.col("team_id") == team_id).agg(F.min("player_id").alias("player_id"))
    visited = source.filter(F.col("player_id").isNotNull()).withColumn("hops", F.lit(0)).checkpoint()
    frontier = visited
    hops = 0
    while True:
        reached = edges.join(frontier.select("player_id"), "player_id").select(*TG).distinct()
        nxt = (
            edges.join(reached, TG).select("player_id").distinct()
            .join(visited.select("player_id"), "player_id", "left_anti")
        )
        hops += 1
        frontier = nxt.withColumn("hops", F.lit(hops)).checkpoint()
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier).checkpoint()
    return visited.select("player_id", F.col("hops").cast("int").alias("hops"))
