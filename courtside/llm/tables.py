"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.outputs import materialize, run_dir

#: ASCII white space; a word is a run of anything else.
SPACES = r"\x20\x09-\x0D"

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_A_BATCH = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back."""
    return materialize(df, run_dir(df.sparkSession, job))


def staged_texts(df: DataFrame, job: str) -> DataFrame:
    """``staged`` for what Python makes of whole texts.

    These are large rows: the usual 10,000 at a time take hundreds of megabytes in an
    executor. Workers get TEXTS_A_BATCH at a time; the session's setting is restored afterwards.
    """
    conf = df.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, min(int(before), TEXTS_A_BATCH) if int(before) > 0 else TEXTS_A_BATCH)
    try:
        return staged(df, job)
    finally:
        conf.set(BATCH_ROWS, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words in a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold that a document falls in, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
