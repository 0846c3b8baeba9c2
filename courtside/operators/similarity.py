"""Players with similar profiles: exact nearest neighbours through a tree of cells.

Halving planes, one dimension after another, cut the space of profiles into cells of about
CELL points. Each point first finds its nearest neighbours within its own cell. The
furthest of them bounds how far away a better one can be, so the point then visits just
the cells that this bound reaches. Players with equal profiles are one point, which
names only as many of them as anyone can need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.stats import METRICS

NEIGHBOURS = 10
CELL = 1000
SAMPLE = 20_000
DIMS = len(METRICS)


def profiles(played: DataFrame) -> DataFrame:
    """(player_id, at): each player's metrics per second, in standard deviations over all players."""
    totals = played.groupBy("player_id").agg(F.sum("seconds").alias("seconds"), *[F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in METRICS])
    rates = totals.select("player_id", *[(F.col(m) / F.col("seconds")).alias(m) for m in METRICS])
    spread = rates.agg(*[F.stddev_pop(m).alias(f"{m}_spread") for m in METRICS])  # one row
    scaled = [F.when(F.col(f"{m}_spread") > 0, F.col(m) / F.col(f"{m}_spread")).otherwise(0.0) for m in METRICS]
    return rates.join(F.broadcast(spread)).select("player_id", F.array(*scaled).alias("at"))


class Cells:
    """Halving planes as a full binary tree: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.planes = depth, np.zeros(2**depth - 1)
        groups = [sample]
        for node in range(len(self.planes)):
            points, axis = groups[node], int(np.log2(node + 1)) % DIMS
            self.planes[node] = np.median(points[:, axis]) if len(points) else 0.0
            below = points[:, axis] <= self.planes[node]
            groups += [points[below], points[~below]]

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for level in range(self.depth):
            node = 2 * node + 1 + (points[:, level % DIMS] > self.planes[node])
        return node - len(self.planes)

    def within(self, point: np.ndarray, reach: float) -> list[int]:
        """The cells that lie at least partly within reach."""
        nodes = [0]
        for level in range(self.depth):
            x = point[level % DIMS]
            nodes = [2 * n + 1 + side for n in nodes for side in (0, 1) if (x - reach <= self.planes[n], x + reach > self.planes[n])[side]]
        return [node - len(self.planes) for node in nodes]


def nearest(queries: np.ndarray, points: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and distance of the ``top`` nearest points of each query, nearest first."""
    distance = np.sqrt(((queries[:, None] - points) ** 2).sum(axis=2))
    order = np.argsort(distance, axis=1, kind="stable")[:, :top]
    return order, np.take_along_axis(distance, order, axis=1)


def _search(queries: pd.DataFrame, points: pd.DataFrame, top: int) -> pd.DataFrame:
    """(point, other, distance) of the nearest points for each query of a cell."""
    found = [pd.DataFrame({"point": [], "other": [], "distance": []}).astype({"point": "int64", "other": "int64"})]
    if len(queries) and len(points):
        there, ids = np.stack(points["at"].to_list()), points["point"].to_numpy()
        for start in range(0, len(queries), CELL):
            some = queries.iloc[start : start + CELL]
            order, distance = nearest(np.stack(some["at"].to_list()), there, top)
            found.append(pd.DataFrame({"point": np.repeat(some["point"], order.shape[1]), "other": ids[order].ravel(), "distance": distance.ravel()}))
    return pd.concat(found[1:] or found)


def similar_players(profile: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """(player_id, similar_player_id, distance): the ``n`` nearest other players of each.

    profile: player_id and its place ``at``, stored, as it is read several times.
    """
    nth = F.row_number().over(Window.partitionBy("at").orderBy("player_id"))
    named = profile.withColumn("nth", nth).filter(F.col("nth") <= n + 1)
    points = named.groupBy("at").agg(F.min("player_id").alias("point"), F.sort_array(F.collect_list("player_id")).alias("players")).checkpoint()
    size = points.count()
    sample = points.orderBy(F.xxhash64("point")).limit(SAMPLE).select("at").toPandas()["at"]
    cells = Cells(np.array(sample.to_list()).reshape(-1, DIMS), max(0, int(np.ceil(np.log2(max(1, size) / CELL)))))

    @F.pandas_udf("long")
    def cell_of(at: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.stack(at.to_list())) if len(at) else [], dtype="int64")

    @F.pandas_udf("array<long>")
    def other_cells(at: pd.Series, reach: pd.Series, cell: pd.Series) -> pd.Series:
        return pd.Series([[c for c in cells.within(np.asarray(x), r) if c != own] for x, r, own in zip(at, reach, cell, strict=True)])

    placed = points.select("point", "at", cell_of("at").alias("cell"))
    search = lambda queries: queries.toDF("point", "at", "cell").groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(
        lambda q, p: _search(q, p, n + 1), "point long, other long, distance double"
    )
    own = search(placed).checkpoint()
    reach = own.groupBy("point").agg(F.when(F.count(F.lit(1)) > n, F.max("distance")).otherwise(float("inf")).alias("reach"))
    visits = placed.join(reach, "point").select("point", "at", F.explode(other_cells("at", "reach", "cell")).alias("cell"))

    known = points.select(F.col("point").alias("other"), "players")
    near = own.union(search(visits)).join(known, "other").select("point", F.explode("players").alias("similar_player_id"), "distance")
    closest = Window.partitionBy("point").orderBy("distance", "similar_player_id")
    near = near.withColumn("rank", F.row_number().over(closest)).filter(F.col("rank") <= n + 1)
    lists = near.groupBy("point").agg(F.sort_array(F.collect_list(F.struct("rank", "similar_player_id", "distance"))).alias("near"))

    at_point = points.select("at", "point").join(lists, "point")
    others = F.slice(F.filter("near", lambda x: x["similar_player_id"] != F.col("player_id")), 1, n)
    return profile.join(at_point, "at").select("player_id", F.inline(others)).drop("rank")
