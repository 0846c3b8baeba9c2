"""Jobs that follow records over time: histories, repairs, corrections and audits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import completion, corrections, matchups, repair, similarity
from courtside.operators.draft import draft_value
from courtside.operators.history import game_versions, validity_spans
from courtside.operators.lines import played_lines
from courtside.operators.record_book import record_book
from courtside.operators.stats import METRICS, current_stat_lines
from courtside.plans.outputs import materialize, run_dir
from courtside.plans.warehouse import changes, read_current, replace_keys
from courtside.sources.tables import STAT_METRICS, Tables


def merge_history(spark: SparkSession, store_dir: str, games: DataFrame) -> None:
    """Merge landed game rows into the stored history.

    Only versions not stored yet count, whenever they landed; the spans of their games
    are built again. Spans are written before the versions, so a merge that
    died half-way is done again by the next one. The same input changes nothing.
    """
    versions_dir, spans_dir = (os.path.join(store_dir, name) for name in ("versions", "spans"))
    fresh, stored, key = game_versions(games), changes(spark, versions_dir), ["game_id", "updated_at"]
    versions = fresh
    if stored is not None:
        stored = stored.select(fresh.columns)
        fresh = fresh.join(stored.select(key), key, "left_anti").checkpoint()
        if fresh.isEmpty():
            return
        versions = fresh.union(stored.join(fresh.select("game_id").distinct(), "game_id", "left_semi").select(fresh.columns))
    replace_keys(spark, spans_dir, validity_spans(versions), ["game_id"])
    replace_keys(spark, versions_dir, fresh, key)


def read_history(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The stored spans; None before the first merge."""
    return read_current(spark, os.path.join(store_dir, "spans"), ["game_id"])


def game_history_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the landed games into a history table and return all its validity spans."""
    store = store_dir or run_dir(spark, "game_history")
    merge_history(spark, store, Tables(spark, tables_dir).games)
    return read_history(spark, store)


def repair_player_ids_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find missing player ids again. Writes the current stat lines with the ids filled in to
    ``outcome=complete`` of a new folder, and those that stay without one to ``outcome=unknown_player``."""
    out = out_dir or run_dir(spark, "repair_player_ids")
    lines = materialize(current_stat_lines(Tables(spark, tables_dir).stat_lines), os.path.join(out, "current"))
    repaired = materialize(repair.repaired_ids(lines), os.path.join(out, "repairs"))
    filled = lines.join(repaired.select("stat_id", F.col("player_id").alias("found")), "stat_id", "left")
    filled = filled.withColumn("player_id", F.coalesce("player_id", "found")).drop("found")
    outcome = F.when(F.col("player_id").isNull(), "unknown_player").otherwise("complete")
    filled.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(os.path.join(out, "stat_lines"))
    return repaired


def landed_stats_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the stat records of landed API pages and the stat-line table."""
    t = Tables(spark, tables_dir)
    return corrections.landed_stats_audit(t.api_pages, t.stat_lines)


def report_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported totals and leaders that later corrections changed."""
    t = Tables(spark, tables_dir)
    return corrections.report_corrections(t.stat_lines, t.games)


def with_without_player_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's results with and without each of its players, per season."""
    t = Tables(spark, tables_dir)
    return matchups.with_without_player(played_lines(t.stat_lines, t.games, ()), t.games)


def defense_by_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each team allows opposing guards, forwards and centres a game, per season."""
    t = Tables(spark, tables_dir)
    return matchups.defense_by_position(current_stat_lines(t.stat_lines, METRICS, names=False), t.games, t.players)


def similar_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten players most like each player in scoring, rebounding, passing and blocking per minute."""
    t = Tables(spark, tables_dir)
    profiles = similarity.profiles(played_lines(t.stat_lines, t.games, METRICS))
    return similarity.similar_players(materialize(profiles, run_dir(spark, "player_profiles")))


def fill_missing_metrics_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current stat lines to a new folder, with the missing numbers filled in that the
    line's other numbers determine; returns one row per number filled in."""
    lines = current_stat_lines(Tables(spark, tables_dir).stat_lines, ("min", *STAT_METRICS))
    out = out_dir or run_dir(spark, "fill_missing_metrics")
    completed = materialize(completion.complete_metrics(lines), os.path.join(out, "stat_lines"))
    return completed.select("stat_id", F.inline("filled"))


def record_book_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the single-game records of the league and of each team were broken."""
    t = Tables(spark, tables_dir)
    return record_book(played_lines(t.stat_lines, t.games, METRICS))


def draft_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafted players' career points against those expected of their draft number."""
    t = Tables(spark, tables_dir)
    points = played_lines(t.stat_lines, t.games, ("pts",)).groupBy("player_id").agg(F.sum("pts").alias("pts"))
    return draft_value(t.players, materialize(points, run_dir(spark, "career_points")))
