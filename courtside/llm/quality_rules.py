"""Quality rules as a ledger of measurements and failure bits.

Every text is measured once. Each rule is a condition on the measurements and
owns one bit; the ledger stores the bits of all rules that a text fails, so a
policy, which is a named and versioned choice of rules, is applied by one
bitwise AND, and changing a policy reads no text again. ``ablations`` tells
from counts by bit pattern what each rule of a policy removes, alone and in all.

NULL and empty texts have zero measurements and fail ``few_words``. Repeated
rows are judged alike, an empty table gives an empty ledger, and the input's
own columns are kept whatever their names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import free_name, read_table

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rules in the order of their bits: a text that meets the condition fails.
#: New rules go at the end, so that stored bits keep their meaning.
RULES = {
    "few_words": "{m}.n_words < 20",
    "repeated_words": "100 * {m}.n_repeat_words > 30 * {m}.n_words",
    "symbols": "10 * {m}.n_symbols > {m}.n_words",
    "repeated_lines": "2 * {m}.n_dup_lines > {m}.n_lines",
    "short_words": "{m}.word_chars < 2 * {m}.n_words",
    "long_words": "{m}.word_chars > 20 * {m}.n_words",
}

POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "prose-1": tuple(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of WINDOW words found twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    ids ^= ids >> np.uint64(29)
    key = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    ordered = np.sort(key)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(key, repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text or "") - (len(raw) - len(raw.translate(None, SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measures() -> Column:
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in MEASURES) + ">")
    def measures(texts: pa.Array) -> pa.Array:
        rows = [measure_text(text.as_py()) for text in texts]
        columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], fields=list(kind))

    return measures.asNondeterministic()  # a filter on the result must not measure the texts again


def policy_bits(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` and the long ``failed`` (a bit for
    each failed rule); underscores are added to names that ``docs`` has."""
    measures = free_name(docs, "measures")
    measured = docs.withColumn(measures, _measures()(docs[text]))
    failed = [F.when(F.expr(rule.format(m=f"`{measures}`")), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn(free_name(docs, "failed"), sum(failed[1:], failed[0]).cast("long"))


def passes(failed: Column, policy: str = "prose-1") -> Column:
    """Whether a text fails none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablations(rows: DataFrame, policy: str = "prose-1", failed: str = "failed") -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that the policy
    would keep without it. Texts are first counted by bit pattern."""
    bits = F.col(failed).bitwiseAND(F.lit(policy_bits(policy)))
    patterns = rows.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return (
        patterns.select("bits", "n", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            total(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
            total(F.col("bits") == F.col("r.bit")).alias("n_failed_alone"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy."""
    rows = ledger(docs)
    return rows.filter(passes(F.col(rows.columns[-1]), policy)).select(docs.columns)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict for each document."""
    rows = ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id",
        *[f"measures.{name}" for name in MEASURES],
        (~passes(F.col("failed"), "base-1")).alias("base_failed"),
        passes(F.col("failed")).alias("kept"),
        "failed",
    )
