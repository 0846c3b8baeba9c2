"""Jobs over the landed games, stat lines, teams and players tables:
validation, current records, results, season statistics and sequences."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.text import ColumnOrName
from courtside.operators import players as PL
from courtside.operators import quality as Q
from courtside.operators import results as R
from courtside.operators import seasons as S
from courtside.operators import sequences as SEQ
from courtside.operators.games import current_game_facts, typed_games
from courtside.operators.report import LATEST_REPORT_COLUMNS, REPORT_SCHEMA, leader_counts, report_from_current
from courtside.operators.lines import final_game_lines, played_lines
from courtside.operators.stats import current_stat_lines, flat_stat_lines
from courtside.plans.outputs import materialize, run_dir, setting
from courtside.plans.warehouse import merge_latest, read_latest
from courtside.sources.tables import STAT_METRICS, Tables


BOX = ("pts", "reb", "ast", "blk")
LINES_A_TASK = 500_000

Job = Callable[[SparkSession, str], DataFrame]


def in_small_parts(job: Job) -> Job:
    """``job`` with its shuffles split so that a task holds about LINES_A_TASK stat lines.

    Picking current lines takes memory for every line of a part. Where the session's
    number of parts is too small for the landed lines, the result is computed with more
    of them and stored."""

    @wraps(job)
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        parts = -(-Tables(spark, tables_dir).stat_lines.count() // LINES_A_TASK)
        if parts <= int(spark.conf.get("spark.sql.shuffle.partitions")):
            return job(spark, tables_dir)
        with setting(spark, "spark.sql.shuffle.partitions", str(parts)):
            return materialize(job(spark, tables_dir), run_dir(spark, job.__name__))

    return run


def _played(t: Tables, metrics: tuple[ColumnOrName, ...] = BOX) -> DataFrame:
    return played_lines(t.stat_lines, t.games, metrics)


def _results(t: Tables) -> DataFrame:
    return R.game_results(t.games)


# Validation: both jobs write the passing rows and the quarantined rows.

def _split_checked(spark: SparkSession, checked: DataFrame, out: str, key: str, alias: str) -> DataFrame:
    """Write every checked row once, partitioned into ``outcome=clean`` (the
    clean table, rows that break no rule) and ``outcome=quarantine`` (rows
    with the first rule they break); returns the quarantine table.

    Each task keeps a file of either outcome open. With one at a time it would
    first sort all its rows, which takes memory for every one of them."""
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"):
        checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    quarantine = os.path.join(out, "outcome=quarantine")
    if not _exists(spark, quarantine):
        return spark.createDataFrame([], f"{alias} bigint, updated_at timestamp, reason string")
    return Q.quarantined(spark.read.parquet(quarantine), key, alias)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def games_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed game rows: clean and quarantined rows are written in
    one pass; returns the quarantined ones with the first rule each breaks."""
    t = Tables(spark, tables_dir)
    out = os.path.join(run_dir(spark, "games_quarantine"), "games")
    return _split_checked(spark, Q.check_games(t.games, t.teams), out, "id", "game_id")


def stat_lines_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed stat lines against games and box-score identities."""
    t = Tables(spark, tables_dir)
    out = os.path.join(run_dir(spark, "stat_lines_quarantine"), "stat_lines")
    return _split_checked(spark, Q.check_stat_lines(t.stat_lines, t.games), out, "id", "stat_id")


def score_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.score_reconciliation(t.games, t.stat_lines)


def stats_without_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.stats_without_games(t.stat_lines, t.games)


def games_without_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.games_without_stats(t.games, t.stat_lines)


def duplicate_stat_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_stat_lines(Tables(spark, tables_dir).stat_lines)


def team_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.team_name_variants(t.games, t.teams)


def late_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_landings(Tables(spark, tables_dir).stat_lines)


# Players.

def players_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.players_clean(Tables(spark, tables_dir).players)


def namesakes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.namesakes(Tables(spark, tables_dir).players)


def name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return PL.name_variants(t.stat_lines, t.players)


# Results and team records.

def game_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _results(Tables(spark, tables_dir))


def team_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.team_standings(_results(t), t.teams)


def head_to_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.head_to_head(_results(Tables(spark, tables_dir)))


def home_away_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.home_away_splits(_results(Tables(spark, tables_dir)))


def home_court_advantage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.home_court_advantage(_results(Tables(spark, tables_dir)))


def team_rolling_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.team_rolling_form(_results(Tables(spark, tables_dir)))


def rest_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rest_days(_results(Tables(spark, tables_dir)))


# Season and career statistics.

@in_small_parts
def player_season_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.player_season_averages(_played(Tables(spark, tables_dir)))


@in_small_parts
def player_career_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.player_career_totals(_played(Tables(spark, tables_dir)))


@in_small_parts
def season_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.season_leaders(_played(Tables(spark, tables_dir)))


@in_small_parts
def double_doubles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.double_doubles(_played(Tables(spark, tables_dir), ("pts", "reb", "ast", "stl", "blk")))


@in_small_parts
def shooting_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.shooting_splits(_played(Tables(spark, tables_dir), S.SHOOTING))


@in_small_parts
def per36_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.per36_stats(_played(Tables(spark, tables_dir), ("pts", "reb", "ast")))


@in_small_parts
def percentile_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.percentile_ranks(S.player_season_averages(_played(Tables(spark, tables_dir))))


@in_small_parts
def team_leaders_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.team_leaders_season(_played(Tables(spark, tables_dir)))


@in_small_parts
def roster_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.roster_sizes(final_game_lines(t.stat_lines, t.games, ()))


@in_small_parts
def minutes_played_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.minutes_played(final_game_lines(t.stat_lines, t.games, ()))


def team_season_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.team_season_rollup(t.stat_lines, t.games)


@in_small_parts
def game_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.game_scores(_played(Tables(spark, tables_dir), (S.score_tenths(),)))


@in_small_parts
def player_of_game_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.player_of_game(S.game_scores(_played(Tables(spark, tables_dir), (S.score_tenths(),))))


@in_small_parts
def player_game_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.player_game_log(_played(t, ("pts", "reb", "ast")), _results(t))


def approx_distinct_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_players(Tables(spark, tables_dir).stat_lines)


def approx_points_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_points_quantiles(Tables(spark, tables_dir).stat_lines)


# Career sequences.

@in_small_parts
def player_rolling_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEQ.player_rolling_form(_played(Tables(spark, tables_dir), ("pts",)))


@in_small_parts
def scoring_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEQ.scoring_streaks(_played(Tables(spark, tables_dir), ("pts",)))


@in_small_parts
def career_milestones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEQ.career_milestones(_played(Tables(spark, tables_dir), ("pts",)))


@in_small_parts
def player_team_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEQ.player_team_history(_played(Tables(spark, tables_dir), ("pts",)))


# Current records, kept as keyed tables.

LATEST_STAT_COLUMNS = [
    "stat_id", "game_id", "team_id", "player_id", "player_first_name", "player_last_name", "min",
    *STAT_METRICS, "updated_at",
]


def _landed_stat_lines(stat_lines: DataFrame) -> DataFrame:
    return flat_stat_lines(stat_lines).select(*LATEST_STAT_COLUMNS)


def latest_games_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge landed game versions into the games table keyed by game id."""
    target = table_dir or os.path.join(run_dir(spark, "latest_games"), "games")
    merge_latest(spark, target, typed_games(Tables(spark, tables_dir).games), "game_id")
    return read_latest(spark, target, "game_id")


def latest_stat_lines_job(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge landed stat-line versions into the stat-line table keyed by stat id."""
    target = table_dir or os.path.join(run_dir(spark, "latest_stat_lines"), "stat_lines")
    merge_latest(spark, target, _landed_stat_lines(Tables(spark, tables_dir).stat_lines), "stat_id")
    return read_latest(spark, target, "stat_id")


def _stored_current_lines(t: Tables) -> DataFrame:
    """Current stat lines with the report's metrics, picked and written once."""
    return materialize(current_stat_lines(t.stat_lines, BOX), run_dir(t.stat_lines.sparkSession, "current_lines"))


def latest_game_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report for every team and finished game over current records,
    written as a new Parquet table partitioned by season; returns the stored table."""
    t = Tables(spark, tables_dir)
    out = out_dir or os.path.join(run_dir(spark, "latest_game_report"), "report")
    report_from_current(current_game_facts(t.games), _stored_current_lines(t), t.teams).write.mode("errorifexists").partitionBy("season").parquet(out)
    return spark.read.schema(REPORT_SCHEMA).parquet(out).select(*LATEST_REPORT_COLUMNS)


@in_small_parts
def team_efficiency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possession-based offensive, defensive and net ratings per team-season."""
    t = Tables(spark, tables_dir)
    return S.team_efficiency(final_game_lines(t.stat_lines, t.games, S.POSSESSION_INPUTS), _results(t))


def leader_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-games each player led his team in, per season and metric."""
    t = Tables(spark, tables_dir)
    return leader_counts(current_game_facts(t.games), _stored_current_lines(t), t.teams)
