"""Histories, repairs, corrections, audits and matchups by hand-worked rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from courtside.functions import minutes_to_seconds
from courtside.operators.corrections import landed_stats_audit, report_corrections
from courtside.operators.lines import played_lines
from courtside.operators.matchups import defense_by_position, with_without_player
from courtside.operators.repair import repaired_ids
from courtside.operators.sequences import player_team_history
from courtside.plans import record_jobs, report_jobs
from courtside.sources.tables import API_PAGES

from . import builders as B

A, Z = (1, "Owls"), (2, "Newts")


def at(hour):
    return B.T0 + dt.timedelta(hours=hour)


def test_late_versions_split_and_move_stored_spans(spark, tmp_path):
    state = lambda hour, status, points: (7, A, points, Z, "0", {"updated_at": at(hour), "status": status})
    store = str(tmp_path / "history")
    spans = lambda: [(r.valid_from, r.valid_to, r.status, r.home_score) for r in record_jobs.read_history(spark, store).orderBy("valid_from").collect()]
    merge = lambda *rows: record_jobs.merge_history(spark, store, B.games(spark, rows))

    merge(state(1, "live", "10"), state(2, "live", "10"), state(5, "Final", "90"), state(5, "Final", "90"))
    assert spans() == [(at(1), at(5), "live", 10), (at(5), None, "Final", 90)]
    merge(state(3, "live", "n/a"))  # between two versions of one span
    merge(state(4, "live", "10"))
    assert spans() == [(at(1), at(3), "live", 10), (at(3), at(4), "live", None), (at(4), at(5), "live", 10), (at(5), None, "Final", 90)]
    merge(state(0, "live", "10"))  # the first span begins earlier
    before = sorted(glob.glob(f"{store}/*/*"))
    merge(state(0, "live", "10"), state(5, "Final", "90"))
    assert sorted(glob.glob(f"{store}/*/*")) == before
    assert spans()[0] == (at(0), at(3), "live", 10)


def test_audit_of_landed_pages(spark):
    record = lambda stat, pts, last="Ash", **more: {"id": stat, "game": {"id": 10}, "team": {"id": 1}, "player": {"id": 5, "first_name": "a", "last_name": last}, "pts": pts, **more}
    body = lambda *records: json.dumps({"data": records})
    page = lambda fetch, body, status=200, request="stats?x": (fetch, 1, request, "0", status, body, B.T0)
    pages = spark.createDataFrame([
        page(2, body(record(1, 99), record(2, 7), {"pts": 3})),
        page(1, body(record(1, 8), record(1, 9), record(3, 1, "Áb"))),
        page(0, body(record(1, 1)), 502), page(0, body(record(1, 1))[:-2]), page(0, body(record(1, 1)) + ',"x":1'), page(0, body(record(1, 1)), request="games?x"),
    ], API_PAGES)
    lines = B.stat_lines(spark, [
        (1, 10, 1, 5, "a", "Ash", 8, None, None, None), (1, 10, 1, 5, "a", "Ash", 12, None, None, None, {"updated_at": at(2)}),
        (3, None, 1, 5, "a", "ÁB", 1, 2, None, None),
    ])
    assert sorted(map(tuple, landed_stats_audit(pages, lines).collect())) == [
        (2, "id", "2", None), (3, "game_id", "10", None), (3, "last_name", "Áb", "ÁB"), (3, "reb", None, "2"),
    ]


def test_one_csv_file_for_each_season(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    report = report_jobs.box_score_csv_by_season_job(spark, small_dir, teams=[3, 14], seasons=[2021, 2022], out_dir=out)
    assert {r.season for r in report.select("season").distinct().collect()} == {2021, 2022}
    assert {r.team_id for r in report.select("team_id").distinct().collect()} <= {3, 14}
    for season in (2021, 2022):
        (file,) = glob.glob(f"{out}/csv/year={season}/*.csv")
        with open(file, encoding="utf-8") as lines:
            assert next(lines).startswith("season;game_id;team_id;team_name;pts_tot")
            assert sum(1 for _ in lines) == report.filter(f"season = {season}").count()


def test_minutes_beyond_an_integer_are_no_minutes(spark):
    rows = spark.createDataFrame([("40000000",), ("40000000:00",), ("35791394:08",), ("35791394:07",), ("12:30",)], "m string")
    assert [r[0] for r in rows.select(minutes_to_seconds("m")).collect()] == [None, None, None, 2**31 - 1, 750]


def test_lines_without_a_date_end_a_career(spark):
    line = lambda stat, team, date: (stat, stat, team, 5, "a", "b", 1, 1, 1, 1, {"date": date})
    lines = B.stat_lines(spark, [line(1, 1, "soon"), line(2, 1, "2024-01-02"), line(3, 2, "2024-01-03")])
    games = B.games(spark, [(i, A, "9", Z, "9") for i in (1, 2, 3)])
    found = player_team_history(played_lines(lines, games)).orderBy("stint").collect()
    assert [(r.stint, r.team_id, r.first_date and str(r.first_date), r.games) for r in found] == [(1, 1, "2024-01-02", 1), (2, 2, "2024-01-03", 1), (3, 1, None, 1)]
