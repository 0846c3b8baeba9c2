"""Small hand-built landed tables for tests. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtside.sources.tables import GAMES, STAT_LINES

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def games(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, (home id, name), home score, (visitor id, name), visitor score[, extras dict])"""
    out = []
    for r in rows:
        gid, home, hs, visitor, vs = r[:5]
        extra = r[5] if len(r) > 5 else {}
        out.append((
            gid, extra.get("date", "2024-01-01"), extra.get("season", 2023), extra.get("status", "Final"),
            extra.get("period", 4), None, extra.get("postseason", False),
            None if home is None else (home[0], None, home[1]), hs,
            None if visitor is None else (visitor[0], None, visitor[1]), vs,
            extra.get("updated_at", T0),
        ))
    return spark.createDataFrame(out, GAMES)


def stat_lines(spark: SparkSession, rows) -> DataFrame:
    """rows: (stat id, game id, team id, player id, first, last, pts, reb, ast, blk[, extras dict])"""
    out = []
    for r in rows:
        sid, gid, tid, pid, first, last, pts, reb, ast, blk = r[:10]
        extra = r[10] if len(r) > 10 else {}
        metrics = {"pts": pts, "reb": reb, "ast": ast, "blk": blk}
        metrics.update({k: extra.get(k) for k in ("stl", "turnover", "pf", "fgm", "fga", "fg3m", "fg3a",
                                                   "ftm", "fta", "oreb", "dreb")})
        order = ("pts", "reb", "ast", "stl", "blk", "turnover", "pf", "fgm", "fga", "fg3m", "fg3a",
                 "ftm", "fta", "oreb", "dreb")
        out.append((
            sid, None if gid is None else (gid, extra.get("date", "2024-01-01"), extra.get("season", 2023)),
            (tid, None), (pid, first, last, None), extra.get("min", "30:00"),
            *[metrics[m] for m in order], None, None, None, extra.get("updated_at", T0),
        ))
    return spark.createDataFrame(out, STAT_LINES)
