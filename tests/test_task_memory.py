"""What jobs write with settings that bound a task's memory, and that the session keeps its own."""

from __future__ import annotations

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from courtside.plans import stats_jobs
from courtside.plans.stats_jobs import player_of_game_job, stat_lines_quarantine_job


@pytest.fixture
def settings_at_writes(spark, monkeypatch):
    """Runs a job; gives the values that a setting had when it wrote Parquet."""
    write = DataFrameWriter.parquet

    def run(job, tables_dir, name):
        seen, before = [], spark.conf.get(name)
        monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **options: seen.append(spark.conf.get(name)) or write(*args, **options))
        job(spark, tables_dir)
        assert spark.conf.get(name) == before
        return seen

    return run


def test_quarantine_writes_both_outcomes_without_sorting(settings_at_writes, small_dir):
    open_files = settings_at_writes(stat_lines_quarantine_job, small_dir, "spark.sql.maxConcurrentOutputFileWriters")
    assert open_files and min(map(int, open_files)) >= 2


def test_many_lines_are_shuffled_in_more_parts(settings_at_writes, spark, small_dir, monkeypatch):
    whole = player_of_game_job(spark, small_dir).collect()
    monkeypatch.setattr(stats_jobs, "LINES_A_TASK", 100)
    parts = settings_at_writes(player_of_game_job, small_dir, "spark.sql.shuffle.partitions")
    assert parts and int(parts[0]) * 100 >= spark.read.parquet(f"{small_dir}/stat_lines.parquet").count()
    assert whole and sorted(player_of_game_job(spark, small_dir).collect()) == sorted(whole)
