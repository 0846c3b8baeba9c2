"""Ratings and the teammate graph against plain-Python brute force on the
smallest landed tables."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from courtside.operators import graph as GR
from courtside.operators import ratings as RT
from courtside.operators.lines import played_lines
from courtside.operators.results import game_results
from courtside.sources.tables import Tables


@pytest.fixture(scope="module")
def results(spark, small_dir):
    return game_results(Tables(spark, small_dir).games)


@pytest.fixture(scope="module")
def played(spark, small_dir):
    t = Tables(spark, small_dir)
    return played_lines(t.stat_lines, t.games)


def test_elo_matches_a_sequential_replay(results):
    games = sorted(
        (r["game_date"], r["game_id"], r["home_team_id"], r["visitor_team_id"], r["home_score"], r["visitor_score"])
        for r in results.collect() if r["game_date"] is not None
    )
    rating, count = defaultdict(lambda: 1500.0), defaultdict(int)
    for _, _, h, v, hs, vs in games:
        e = 1 / (1 + 10 ** ((rating[v] - rating[h] - 100) / 400))
        s = 1.0 if hs > vs else 0.0 if hs < vs else 0.5
        rating[h] += 20 * (s - e)
        rating[v] -= 20 * (s - e)
        count[h] += 1
        count[v] += 1
    got = {r["team_id"]: (r["games"], r["rating"]) for r in RT.elo_ratings(results).collect()}
    assert set(got) == set(rating)
    for t in rating:
        assert got[t][0] == count[t]
        assert got[t][1] == pytest.approx(rating[t], abs=1e-9)


def test_massey_solves_the_least_squares_problem(results):
    got = defaultdict(dict)
    for r in RT.massey_ratings(results).collect():
        got[r["season"]][r["team_id"]] = r["rating"]
    by_season = defaultdict(list)
    for r in results.collect():
        if r["season"] is not None:
            by_season[r["season"]].append(r)
    assert set(got) == set(by_season)
    for season, games in by_season.items():
        teams = sorted({g["home_team_id"] for g in games} | {g["visitor_team_id"] for g in games})
        idx = {t: i for i, t in enumerate(teams)}
        x = np.zeros((len(games), len(teams)))
        y = np.zeros(len(games))
        for k, g in enumerate(games):
            x[k, idx[g["home_team_id"]]] = 1
            x[k, idx[g["visitor_team_id"]]] = -1
            y[k] = g["home_score"] - g["visitor_score"]
        r = np.array([got[season][t] for t in teams])
        best = np.linalg.lstsq(x, y, rcond=None)[0]
        assert np.sum((x @ r - y) ** 2) == pytest.approx(np.sum((x @ best - y) ** 2), rel=1e-6, abs=1e-6)
        # Within each connected group of teams the ratings sum to zero.
        parent = list(range(len(teams)))

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a
        for g in games:
            parent[find(idx[g["home_team_id"]])] = find(idx[g["visitor_team_id"]])
        sums = defaultdict(float)
        for t in teams:
            sums[find(idx[t])] += got[season][t]
        assert all(abs(s) < 1e-6 for s in sums.values())


def test_pagerank_matches_power_iteration(results):
    got = defaultdict(dict)
    for r in RT.win_graph_pagerank(results).collect():
        got[r["season"]][r["team_id"]] = r["score"]
    by_season = defaultdict(list)
    for r in results.collect():
        if r["season"] is not None and r["winner_team_id"] is not None:
            by_season[r["season"]].append(r)
    for season, games in by_season.items():
        teams = sorted({g["home_team_id"] for g in games} | {g["visitor_team_id"] for g in games})
        n = len(teams)
        w = defaultdict(float)
        losses = defaultdict(float)
        for g in games:
            loser = g["visitor_team_id"] if g["winner_team_id"] == g["home_team_id"] else g["home_team_id"]
            w[(loser, g["winner_team_id"])] += 1
            losses[loser] += 1
        p = {t: 1 / n for t in teams}
        for _ in range(500):
            nxt = {t: 0.15 / n for t in teams}
            for u in teams:
                if losses[u]:
                    for t in teams:
                        nxt[t] += 0.85 * p[u] * w[(u, t)] / losses[u]
                else:
                    for t in teams:
                        nxt[t] += 0.85 * p[u] / n
            p = nxt
        assert sum(got[season].values()) == pytest.approx(1.0)
        for t in teams:
            assert got[season][t] == pytest.approx(p[t], abs=1e-9)


def _teammates(played):
    members = defaultdict(set)
    for r in played.filter("team_id IS NOT NULL").select("player_id", "game_id", "team_id").collect():
        members[(r["game_id"], r["team_id"])].add(r["player_id"])
    adj = defaultdict(set)
    for ps in members.values():
        for p in ps:
            adj[p] |= ps - {p}
            adj[p]
    return adj


def test_components_match_a_graph_search(played):
    adj = _teammates(played)
    want = {}
    for start in sorted(adj):
        if start in want:
            continue
        seen, todo = {start}, [start]
        while todo:
            for q in adj[todo.pop()]:
                if q not in seen:
                    seen.add(q)
                    todo.append(q)
        for q in seen:
            want[q] = min(seen)
    got = {r["player_id"]: r["component_id"] for r in GR.teammate_components(played).collect()}
    assert got == want


def test_distances_match_breadth_first_search(played):
    adj = _teammates(played)
    source = min(r["player_id"] for r in played.filter("team_id = 14").select("player_id").collect())
    want, todo = {source: 0}, deque([source])
    while todo:
        p = todo.popleft()
        for q in adj[p]:
            if q not in want:
                want[q] = want[p] + 1
                todo.append(q)
    got = {r["player_id"]: r["hops"] for r in GR.teammate_distances(played, 14).collect()}
    assert got == want
