"""Completed lines, record books, crawl plans, odds and impacts by hand-worked rows and
brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import numpy as np
import pytest

from courtside.operators.completion import complete_metrics
from courtside.operators.draft import draft_value
from courtside.operators.impact import floor_shares, numbered_players, player_impact
from courtside.operators.lines import played_lines
from courtside.operators.playoffs import playoff_odds
from courtside.operators.results import game_results
from courtside.sources.fields import landed_fields
from courtside.sources.tables import API_PAGES, PLAYERS, TEAMS

from . import builders as B


def test_numbers_are_filled_only_where_one_fits(spark):
    columns = ["pts", "fgm", "fg3m", "ftm", "reb", "oreb", "dreb"]
    rows = [
        (1, None, 4, 1, 2, 9, None, 4),
        (2, 10, None, 1, 2, 3, 5, None),  # half a shot, and fewer than no rebounds
        (3, 10, None, None, 2, None, None, 1),
        (4, 99, 4, 1, 2, 9, 1, 1),  # breaks both identities, but is complete
        (5, 11, None, 1, 2, 0, 0, None),
        (6, None, 2**30, 1, 2, None, 2**31 - 1, 1),  # more than an integer holds
    ]
    lines = complete_metrics(spark.createDataFrame(rows, "stat_id long, " + ", ".join(f"{c} int" for c in columns)))
    got = {r.stat_id: (dict(map(tuple, r.filled)), tuple(r[c] for c in columns)) for r in lines.collect()}
    assert got[1] == ({"pts": 11, "oreb": 5}, (11, 4, 1, 2, 9, 5, 4))
    assert got[5] == ({"fgm": 4, "dreb": 0}, (11, 4, 1, 2, 0, 0, 0))
    assert all(got[n] == ({}, rows[n - 1][1:]) for n in (2, 3, 4, 6))


def pages(spark, rows):
    """rows: (crawl id, request, cursor, status, body, hour)"""
    return spark.createDataFrame([(n, c, r, k, s, b, B.T0 + dt.timedelta(hours=h)) for n, (c, r, k, s, b, h) in enumerate(rows)], API_PAGES)


def test_fields_of_any_depth_and_type(spark):
    body = lambda *records: json.dumps({"data": records})
    deep = {"a": {"b": {"C": [1, {"no": 1}], "c": None}}, "é": True}
    landed = pages(spark, [
        (1, "games?x=1?y", "0", 200, body(deep, 5, "{}", [deep]), 2), (1, "games", "0", 200, body({"a": 1.5, "a.b": {}}), 1),
        (1, "games", "0", 500, body({"error": 1}), 0), (1, "teams", "0", 200, body(), 0), (1, "games", "1", 200, '{"data": [{"cut": 1', 0),
    ])
    got = {(r.path, r.json_type): (r.record_count, r.endpoint_records, r.first_seen.hour - 12, r.last_seen.hour - 12) for r in landed_fields(landed).collect()}
    assert got == {
        ("a", "object"): (1, 2, 2, 2), ("a", "number"): (1, 2, 1, 1), ("a.b", "object"): (2, 2, 1, 2),
        ("a.b.C", "array"): (1, 2, 2, 2), ("a.b.c", "null"): (1, 2, 2, 2), ("é", "boolean"): (1, 2, 2, 2),
    }
    assert landed_fields(landed.limit(0)).count() == 0


def test_expected_points_never_rise_with_the_draft_number(spark):
    drafted = [(1, 1, 10), (2, 2, 40), (3, 2, 10), (4, 5, 20), (5, 9, None)]  # player, number, points
    players = spark.createDataFrame([tuple({"id": p, "draft_year": 2010, "draft_number": n}.get(f) for f in PLAYERS.fieldNames()) for p, n, _ in drafted], PLAYERS)
    points = spark.createDataFrame([(p, pts) for p, _, pts in drafted if pts], "player_id long, pts int")
    got = {r.player_id: (r.points, r.expected) for r in draft_value(players, points).collect()}
    assert got == {1: (10, 20.0), 2: (40, 20.0), 3: (10, 20.0), 4: (20, 20.0), 5: (0, 0.0)}
    assert draft_value(players.limit(0), points).count() == 0


def test_odds_match_all_outcomes_of_the_open_games(spark):
    decided = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5)]  # the first side won
    to_play = [(1, 4), (2, 4), (3, 1), (5, 2), (3, 2)]
    game = lambda n, h, v, date, **more: (n, (str(h), "H"), "9", (f" {v}", "V"), "8", {"season": 2024, "date": date, **more})
    rows = [game(n, *sides, "2025-01-14") for n, sides in enumerate(decided)]
    rows += [game(20 + n, *sides, "2025-01-15", status="Final" if n else "7:00 pm") for n, sides in enumerate(to_play)]
    rows += [game(40, 4, 1, "2025-02-01", status="Postponed"), game(41, 4, 1, "2025-01-01", postseason=True), game(42, 4, 4, "2025-01-01")]
    teams = spark.createDataFrame([(t, None, None, "East" if t < 5 else None, None, None, None) for t in range(1, 6)], TEAMS)

    wins = {t: sum(w == t for w, _ in decided) for t in range(1, 6)}
    losses = {t: sum(l == t for _, l in decided) for t in range(1, 6)}
    strength = {t: (wins[t] + 1) / (losses[t] + 1) for t in wins}
    total = {t: sum(t in sides for sides in decided + to_play) for t in wins}
    odds, expected = dict.fromkeys(range(1, 5), 0.0), dict.fromkeys(range(1, 5), 0.0)
    for outcome in itertools.product((0, 1), repeat=len(to_play)):
        chance, final = 1.0, dict(wins)
        for sides, loser_first in zip(to_play, outcome):
            winner, loser = sides[loser_first], sides[1 - loser_first]
            chance *= strength[winner] / (strength[winner] + strength[loser])
            final[winner] += 1
        for t in odds:
            expected[t] += chance * final[t]
            odds[t] += chance * (sum(final[o] / total[o] > final[t] / total[t] for o in odds) < 2)

    got = {r.team_id: r for r in playoff_odds(B.games(spark, rows), teams, places=2).collect()}
    assert set(got) == set(odds)
    for t, r in got.items():
        assert (r.conference, r.wins, r.losses) == ("East", wins[t], losses[t])
        assert r.expected_wins == pytest.approx(expected[t]) and r.odds == pytest.approx(odds[t], abs=0.02)
    assert playoff_odds(B.games(spark, rows), teams, season=1999).count() == 0


def test_impacts_match_the_normal_equations(spark):
    draw = np.random.default_rng(3)
    games, lines = [], []
    for g in range(40):
        games.append((g, ("1", "Owls"), str(90 + draw.integers(30)), ("2", "Newts"), str(90 + draw.integers(30))))
        lines += [(g * 20 + p, g, 1 + (p + g) % 2, p, "A", "B", 1, 1, 1, 1, {"min": f"{draw.integers(48)}:30"}) for p in range(12)]
    lines.append((9999, 0, 7, 77, "A", "B", 1, 1, 1, 1))  # of neither side
    lines.append((9998, 0, 1, 0, "A", "B", 1, 1, 1, 1, {"min": "10"}))  # a second line in one game
    games = B.games(spark, games)
    shares = floor_shares(game_results(games), played_lines(B.stat_lines(spark, lines), games, ())).checkpoint()
    table = np.zeros((40, 13))
    table[:, 12] = 1
    margins = np.zeros(40)
    for r in shares.collect():
        table[r.game_id, r.player_id] = r.share
        margins[r.game_id] = r.margin
    want = np.linalg.solve(table.T @ table + np.diag([100.0] * 12 + [0]), table.T @ margins)
    got = sorted(map(tuple, player_impact(shares, numbered_players(shares)).collect()))
    assert [g[:2] for g in got] == [(p, 40) for p in range(12)]
    assert [g[2] for g in got] == pytest.approx(want[:12], rel=1e-3, abs=1e-6)
    assert player_impact(shares.limit(0), numbered_players(shares.limit(0))).count() == 0
