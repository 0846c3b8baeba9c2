"""Where jobs put what they write.

Jobs write into the cluster's shared folder, the one named by the session's
``spark.checkpoint.dir``, so every executor can read what another wrote and a
lost executor loses nothing. Each run gets a folder of its own, so lazy
DataFrames returned over earlier outputs stay valid.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, from the session's settings.

    A local session (one machine) without one gets a fresh temporary folder;
    on a cluster the setting is required, since a machine-local folder is not
    visible to the other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="courtside-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "courtside", job, uuid.uuid4().hex)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting ``name`` is ``value`` for what is written inside, and as before afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame reading it back.

    Cuts the lineage: later actions (previews, a CSV copy, the caller's own
    collect) read the written table instead of recomputing the plan, and a
    lost executor does not force a recomputation from the raw inputs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
