"""Files dated in the past, and corrections that move a stat line to another game.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from courtside.operators.seasons import percentile_ranks
from courtside.sources.tables import SCHEMAS



def land(spark, folder, name, rows, part, days_ago=0):
    """Write rows (dicts) as one more file of the landed table ``name``."""
    table = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table, exist_ok=True)
    filled = [tuple(row.get(field.name) for field in SCHEMAS[name]) for row in rows]
    written = os.path.join(folder, f"{name}-{part}")
    spark.createDataFrame(filled, SCHEMAS[name]).coalesce(1).write.parquet(written)
    source = next(f for f in os.listdir(written) if f.startswith("part-"))
    target = os.path.join(table, f"{part}.parquet")
    os.link(os.path.join(written, source), target)
    then = time.time() - days_ago * 86400
    os.utime(target, (then, then))


def line(stat_id, game_id, pts, day):
    return {"id": stat_id, "game": (game_id, "2023-11-01", 2023), "team": (1, "AAA"), "player": (stat_id, "A", "B", "G"),
            "pts": pts, "reb": 1, "ast": 1, "blk": 1, "updated_at": dt.datetime(2023, 11, day)}


def final(game_id, day=1):
    side = lambda i: (str(i), "AAA", f"Team {i}")
    return {"id": game_id, "date": "2023-11-01", "season": 2023, "status": "Final", "period": 4, "home_team": side(1), "visitor_team": side(2),
            "home_team_score": "9", "visitor_team_score": "7", "updated_at": dt.datetime(2023, 11, day)}


def table(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows], SCHEMAS[name])


def two_teams(spark):
    return table(spark, "teams", [{"id": i, "full_name": f"Team {i}"} for i in (1, 2)])


def test_percentile_ranks_by_hand(spark):
    rows = [(2020, 1, 5.0), (2020, 2, 5.0), (2020, 3, 9.0), (2020, 4, 1.0), (2020, 5, 9.5), (2021, 1, 3.0), (None, 1, 3.0), (2021, 2, None)]
    ranks = percentile_ranks(spark.createDataFrame(rows, "season int, player_id long, ppg double"))
    found = {(r.season, r.player_id): r.pct_rank for r in ranks.collect()}
    assert found == {(2020, 4): 0.0, (2020, 1): 0.25, (2020, 2): 0.25, (2020, 3): 0.75, (2020, 5): 1.0, (2021, 1): 0.0}
