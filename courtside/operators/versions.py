"""Versioned landings: a record id can land several times.

Game and stat-line records are landed once per version (scheduled, live,
final; corrections), and some landings are exact repeats. The current record
of an id is its version with the greatest ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampType,
)

_FIXED_WIDTH = (BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType, TimestampType)


def latest_versions(df: DataFrame, key: str, order: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Built as ``max_by`` aggregates, so each task first reduces its own
    versions of a key (map-side) and only one candidate per key and task is
    shuffled: a key landed millions of times costs no more shuffle than a key
    landed once, and no group is ever gathered in one place. When every
    column is fixed-width (numbers, dates, timestamps, booleans) each gets its
    own ``max_by`` and the whole step is a hash aggregate; text columns are
    packed into one struct, which makes it a sort-based aggregate, so callers
    on hot paths turn text into numbers first. Rows sharing key and order
    value must be identical copies, as landed data guarantees.

    Select only the columns you need before calling: Catalyst cannot prune
    columns through the aggregate.
    """
    cols = [f for f in df.schema.fields if f.name != key]
    fixed = [f.name for f in cols if isinstance(f.dataType, _FIXED_WIDTH)]
    other = [f.name for f in cols if not isinstance(f.dataType, _FIXED_WIDTH)]
    aggs = [F.max_by(c, order).alias(c) for c in fixed if c != order] + [F.max(order).alias(order)]
    if other:
        aggs.append(F.max_by(F.struct(*other), order).alias("_v"))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_v.{c}").alias(c) if c in other else F.col(c) for c in [f.name for f in cols]])


def duplicate_landings(df: DataFrame, key: str, order: str = "updated_at") -> DataFrame:
    """(key, order) pairs landed two or more times unchanged, with their count."""
    return (
        df.groupBy(key, order)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
