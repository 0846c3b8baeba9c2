"""Missing numbers of stat lines, worked out from the line's other numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.sql_text import CURRENT_LINES

# What ties a line's numbers together: the weighted numbers of each identity add up to 0.
IDENTITIES = (
    {"pts": -1, "fgm": 2, "fg3m": 1, "ftm": 1},
    {"reb": -1, "oreb": 1, "dreb": 1},
)
GREATEST_INT = 2**31 - 1


def _missing_number(metric: str, identity: dict[str, int]) -> Column:
    """The value of ``metric`` that makes the identity hold, if it alone is missing."""
    others = [F.col(m).cast("long") * weight for m, weight in identity.items() if m != metric]
    rest = sum(others[1:], others[0])  # NULL if another number is missing too
    weight = -identity[metric]
    fits = (rest % weight == 0) & (rest / weight).between(0, GREATEST_INT)
    return F.when(F.col(metric).isNull() & fits, (rest / weight).cast("int"))


def complete_metrics(lines: DataFrame) -> DataFrame:
    """``lines`` with the numbers filled in that the identities determine.

    ``filled`` lists each number filled in as (metric, value). A number stays NULL
    if another one of its identity is missing, or if only a fraction or a
    negative number would fit. Numbers that are present never change, even where they
    break an identity.
    """
    found = {metric: _missing_number(metric, identity) for identity in IDENTITIES for metric in identity}
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), value.alias("value")) for m, value in found.items()])
    return lines.withColumns(
        {m: F.coalesce(m, value) for m, value in found.items()}
        | {"filled": F.filter(entries, lambda entry: entry["value"].isNotNull())}
    )


FILL_MISSING_METRICS_SQL = f"""
WITH {CURRENT_LINES},
found AS (
  SELECT id AS stat_id, unnest([
    {{'metric': 'pts', 'had': pts, 'value': 2.0 * fgm + fg3m + ftm}},
    {{'metric': 'fgm', 'had': fgm, 'value': (pts - fg3m - ftm) / 2.0}},
    {{'metric': 'fg3m', 'had': fg3m, 'value': pts - 2.0 * fgm - ftm}},
    {{'metric': 'ftm', 'had': ftm, 'value': pts - 2.0 * fgm - fg3m}},
    {{'metric': 'reb', 'had': reb, 'value': 1.0 * oreb + dreb}},
    {{'metric': 'oreb', 'had': oreb, 'value': 1.0 * reb - dreb}},
    {{'metric': 'dreb', 'had': dreb, 'value': 1.0 * reb - oreb}}]) AS f FROM cur_lines)
SELECT stat_id, f.metric AS metric, CAST(f.value AS INTEGER) AS value
FROM found WHERE f.had IS NULL AND f.value >= 0 AND f.value = floor(f.value)
"""
