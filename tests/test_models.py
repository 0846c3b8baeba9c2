"""Learned models and sketches judged on held-out data and exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from courtside.operators import seasons as S
from courtside.operators.results import game_results
from courtside.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return Tables(spark, mid_dir)


def test_distinct_players_within_five_percent(tables):
    exact = (
        tables.stat_lines.filter("team.id IS NOT NULL AND player.id IS NOT NULL AND game.season IS NOT NULL")
        .groupBy(F.col("team.id").alias("team_id"), F.col("game.season").alias("season"))
        .agg(F.countDistinct("player.id").alias("n"))
    )
    est = S.approx_distinct_players(tables.stat_lines)
    rows = est.join(exact, ["team_id", "season"], "full").collect()
    assert all(r["players_estimate"] is not None and r["n"] is not None for r in rows)
    for r in rows:
        if r["n"] < 20:
            assert r["players_estimate"] == r["n"]
        else:
            assert abs(r["players_estimate"] - r["n"]) <= 0.05 * r["n"]
