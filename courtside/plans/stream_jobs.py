"""Scheduled runs of the streaming feeds: each run processes everything
landed so far and stops. Pass the same ``work_dir`` to a later run to resume
from its checkpoint; by default every call starts a fresh feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.plans.outputs import run_dir
from courtside.streaming import feeds


def stream_pages_ingest_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return feeds.stream_pages_ingest(spark, tables_dir, work_dir or run_dir(spark, "stream_pages_ingest"))


def stream_live_scores_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return feeds.stream_live_scores(spark, tables_dir, work_dir or run_dir(spark, "stream_live_scores"))


def stream_game_finals_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return feeds.stream_game_finals(spark, tables_dir, work_dir or run_dir(spark, "stream_game_finals"))


def stream_team_totals_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return feeds.stream_team_totals(spark, tables_dir, work_dir or run_dir(spark, "stream_team_totals"))


def hourly_landing_counts_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return feeds.stream_hourly_landing_counts(spark, tables_dir, work_dir or run_dir(spark, "hourly_landing_counts"))


def crawl_sessions_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return feeds.stream_crawl_sessions(spark, tables_dir, work_dir or run_dir(spark, "crawl_sessions"))
