"""The report on a hand-sized case that pins ties, duplicates, NULLs and
missing keys. All teams, players and numbers are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from courtside.operators.games import flatten_games, team_games

from . import builders as B

GAMES = [
    (101, ("1", "Ants"), "110", ("14", "Bees"), "105"),   # both sides selected
    (101, ("1", "Ants"), "110", ("14", "Bees"), "105"),   # repeated game row
    (102, ("2", "Owls"), "99", ("17", "Cats"), "101"),    # visitor only
    (103, ("24", "Dogs"), "120", ("2", "Owls"), "90"),    # home only
    (104, ("2", "Owls"), "88", ("3", "Rams"), "87"),      # neither side
    (105, ("1", "Ants"), "0", ("2", "Owls"), "0"),        # no stat lines
]

LINES = [
    (1, 101, 1, 11, "Ana", "Young", 30, 4, 10, 0),    # loses a tie on last name
    (2, 101, 1, 12, "Bo", "Adams", 30, 12, 2, 3),     # wins that tie
    (3, 101, 14, 21, "Cy", "Lee", 20, 5, 7, 1),       # unbroken ties
    (4, 101, 14, 22, "Di", "Lee", 20, 9, 7, 0),
    (5, 102, 17, 31, None, "Solo", 25, 8, 3, None),   # NULL first name
    (6, 102, 17, 32, "Ed", "Zane", None, 2, 9, None), # NULL metrics
    (7, 102, 2, 41, "Fay", "Out", 50, 1, 1, 1),       # team not selected
    (8, 103, 24, 51, "Gus", "King", 10, 3, 1, 2),     # repeated line
    (8, 103, 24, 51, "Gus", "King", 10, 3, 1, 2),
    (9, 106, 24, 51, "Gus", "King", 7, 1, 1, 0),      # game never landed
]

REPORT = [
    (101, 1, "Ants", 60, 16, 12, 3, "Bo Adams", "Bo Adams", "Ana Young", "Bo Adams"),
    (101, 14, "Bees", 40, 14, 14, 1, "Cy Lee", "Di Lee", "Cy Lee", "Cy Lee"),
    (101, 14, "Bees", 40, 14, 14, 1, "Cy Lee", "Di Lee", "Di Lee", "Cy Lee"),
    (101, 14, "Bees", 40, 14, 14, 1, "Di Lee", "Di Lee", "Cy Lee", "Cy Lee"),
    (101, 14, "Bees", 40, 14, 14, 1, "Di Lee", "Di Lee", "Di Lee", "Cy Lee"),
    (102, 17, "Cats", 25, 10, 12, None, "Solo", "Solo", "Ed Zane", "Solo"),
    (103, 24, "Dogs", 20, 6, 2, 4, "Gus King", "Gus King", "Gus King", "Gus King"),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_team_id_text_is_trimmed_and_strict(spark):
    games = flatten_games(B.games(spark, [
        (301, (" 14", "Bees"), "1", ("14.0", "Bees"), "2"),
        (302, ("N/A", "X"), "1", (None, "Y"), "2"),
        (303, None, None, ("1", "Ants"), "3"),
    ]))
    got = {(r["game_id"], r["team_id"]) for r in team_games(games).collect()}
    assert got == {(301, 14), (303, 1)}
