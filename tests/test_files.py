"""JSON and CSV round trips through real files, each in a fresh folder."""

from __future__ import annotations

from collections import Counter
from courtside.sources.files import  read_games


def test_json_reads_are_permissive(spark, tmp_path):
    path = tmp_path / "mixed.json"
    # Made-up records: a good one, a number where text is expected, a
    # mistyped id, a broken line and a one-line array of two records.
    path.write_text(
        '{"id": 1, "home_team": {"id": "14", "full_name": "Bees"}, "home_team_score": "9"}\n'
        '{"id": 2, "home_team": {"id": 14}, "home_team_score": 7}\n'
        '{"id": "x", "home_team_score": "3"}\n'
        '{"id": 4, "home_team": \n'
        '[{"id": 5}, {"id": 6}]\n'
    )
    rows = read_games(spark, str(path)).select("id", "home_team.id", "home_team_score").collect()
    got = Counter(tuple(r) for r in rows)
    assert got[(1, "14", "9")] == 1
    assert got[(2, "14", "7")] == 1
    assert got[(5, None, None)] == 1 and got[(6, None, None)] == 1
    assert len(rows) == 6
