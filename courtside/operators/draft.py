"""What drafted players scored against what their place in the draft led to expect."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.sql_text import CURRENT_GAMES, CURRENT_LINES, PLAYED


def _falling_means(numbers: pd.DataFrame) -> pd.DataFrame:
    """Least-squares fit that never rises from one draft number to the next.

    Neighbours that would rise are pooled at their common mean until none does.
    """
    numbers = numbers.sort_values("draft_number")
    pools: list[tuple[int, int, int]] = []  # points, players, draft numbers
    for points, players in zip(numbers["points"].tolist(), numbers["players"].tolist()):
        pool = (points, players, 1)
        while pools and pools[-1][0] * pool[1] <= pool[0] * pools[-1][1]:
            pool = tuple(a + b for a, b in zip(pools.pop(), pool))
        pools.append(pool)
    expected = [points / players for points, players, size in pools for _ in range(size)]
    return numbers[["draft_year", "draft_number"]].assign(expected=expected)


def draft_value(players: DataFrame, played: DataFrame) -> DataFrame:
    """Each drafted player's career points, and the points expected of the draft number.

    The expectation is fitted for each draft year over sums by draft number, so a group
    holds one row for each number given that year. Players who never played count with 0 points.
    """
    points = played.groupBy("player_id").agg(F.sum("pts").alias("points"))
    drafted = (
        players.filter("draft_year IS NOT NULL AND draft_number IS NOT NULL")
        .select(F.col("id").alias("player_id"), "draft_year", "draft_number")
        .join(points, "player_id", "left").fillna(0, ["points"])
    )
    place = ["draft_year", "draft_number"]
    expected = (
        drafted.groupBy(*place).agg(F.sum("points").alias("points"), F.count("*").alias("players"))
        .groupBy("draft_year").applyInPandas(_falling_means, "draft_year int, draft_number int, expected double")
    )
    return drafted.join(expected, place).select("player_id", *place, "points", "expected")


# The fit in closed form: the least over all starts of the greatest mean over all ends.
DRAFT_VALUE_SQL = f"""
WITH {CURRENT_GAMES}, {CURRENT_LINES}, {PLAYED},
scored AS (SELECT player.id AS player_id, sum(pts) AS points FROM played GROUP BY 1),
drafted AS (
  SELECT id AS player_id, draft_year, draft_number, CAST(coalesce(points, 0) AS BIGINT) AS points
  FROM players LEFT JOIN scored ON player_id = id WHERE draft_year IS NOT NULL AND draft_number IS NOT NULL),
numbers AS (SELECT draft_year AS y, draft_number AS n, sum(points) AS s, count(*) AS c FROM drafted GROUP BY ALL),
means AS (
  SELECT a.y, a.n AS first, b.n AS last, sum(m.s) / sum(m.c) AS mean
  FROM numbers a JOIN numbers b ON b.y = a.y AND b.n >= a.n JOIN numbers m ON m.y = a.y AND m.n BETWEEN a.n AND b.n
  GROUP BY ALL),
greatest_means AS (
  SELECT k.y, k.n, first, max(mean) AS mean FROM numbers k JOIN means ON means.y = k.y AND k.n BETWEEN first AND last GROUP BY ALL),
expected AS (SELECT y, n, min(mean) AS expected FROM greatest_means GROUP BY ALL)
SELECT player_id, draft_year, draft_number, points, expected
FROM drafted JOIN expected ON y = draft_year AND n = draft_number
"""
