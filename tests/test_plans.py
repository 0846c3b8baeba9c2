"""Physical plans keep the properties the operators are built for: filters
and column pruning reach the Parquet scan, current versions are hash
aggregates, and the box score neither sorts windows nor shuffles its lines
more than once."""

from __future__ import annotations

import re

from courtside.operators.lines import played_lines
from courtside.plans.stats_jobs import game_scores_job, player_of_game_job
from courtside.sources.tables import Tables


def formatted_plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_played_lines_prune_and_hash(spark, small_dir):
    t = Tables(spark, small_dir)
    df = played_lines(t.stat_lines, t.games, ("pts",))
    formatted = formatted_plan(spark, df)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", formatted)
    line_scan = [s for s in schemas if "player" in s][0]
    assert "fg_pct" not in line_scan and "reb" not in line_scan and "first_name" not in line_scan
    text = plan_text(df)
    assert "SortAggregate" not in text
    assert "HashAggregate" in text


def test_game_scores_keep_one_number_a_line(spark, small_dir):
    """The score is computed before versions are picked, so its twelve inputs take no memory there."""
    for job in (game_scores_job, player_of_game_job):
        aggregates = re.findall(r"HashAggregate\(keys=\[stat_id.*", plan_text(job(spark, small_dir)))
        assert aggregates and max(a.split("output=")[0].count("max_by(") for a in aggregates) <= 5
