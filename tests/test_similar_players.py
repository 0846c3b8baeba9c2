"""Similar players against comparing all players. All profiles are made up."""

from __future__ import annotations

import numpy as np
import pytest

from courtside.operators import similarity


@pytest.mark.parametrize("cell", [20, 1000])
def test_nearest_players_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(similarity, "CELL", cell)
    rng = np.random.default_rng(4)
    at = rng.gamma(2, 1, (400, 4)).round(2)
    at[:60] = at[0]  # players alike
    at[60:100, 1:] = 0
    rows = [(i * 3, x.tolist()) for i, x in enumerate(at)]
    found = similarity.similar_players(spark.createDataFrame(rows, "player_id long, at array<double>").repartition(4)).collect()
    distance = np.sqrt(((at[:, None] - at) ** 2).sum(axis=2))
    by_player = {}
    for r in found:
        assert r.player_id != r.similar_player_id
        assert r.distance == pytest.approx(distance[r.player_id // 3, r.similar_player_id // 3])
        by_player.setdefault(r.player_id // 3, {})[r.similar_player_id] = r.distance
    assert len(by_player) == len(rows)
    for i, others in by_player.items():
        assert sorted(others.values()) == pytest.approx(sorted(np.delete(distance[i], i))[:10])


def test_few_and_no_players(spark):
    rows = [(i, [float(i), 0.0, 0.0, 0.0]) for i in range(4)]
    few = spark.createDataFrame(rows, "player_id long, at array<double>")
    assert similarity.similar_players(few).count() == 12
    assert similarity.similar_players(few.limit(0)).count() == 0
