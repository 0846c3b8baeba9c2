"""How filters overlap: what each removes in every order of applying them.

All filters are evaluated once for each document. From its failures follows a
32-bit survival word, the truth table of the five filters: bit S is set if the
document survives the subset S of them. Adding up the words by position gives
the survivors of all subsets at once, and these numbers answer every question about
orders: what a step removes is the difference of two of them.

The positions are counted by carry-save addition: three words of one weight
become one of that weight and one of twice the weight, bit by bit and for many
words at a time, until few words are left to look into. Each task sends on one
row of counts for each part and label, however many documents it held.

A copy is a text that a document of smaller doc_id has too, anywhere in the table.
Only the first of equal texts is remembered and looked up by doc_id, so many copies
of one text never meet in one task.

NULL texts are empty, and NULL parts are the part named by the empty string. Rows without a doc_id
are neither copies nor have any. Rows that share a doc_id each count, and are copies of
each other only by a smaller doc_id. Documents without a label are neither good nor
toxic. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged

#: A: few words, B: few distinct words, C: many capitals, D: symbols, E: copies.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LABELS = ("kept", "good", "toxic")
COPY = 1 << FILTERS.index("E")

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = re.compile(rb"[#$%&*|]")


def failures(text: str) -> int:
    """A bit for each of the filters A to D that the text fails."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 3 * len(text)) << 2
        | bool(SYMBOLS.search(raw)) << 3
    )


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text or "" for text in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "part": batch["part"],
            "failed": [failures(text) for text in texts],
            "same": [hashlib.blake2b(text.encode(), digest_size=16).digest() for text in texts],
        })


def filter_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for each document (doc_id, lang, text), with a bit for each filter it fails."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    marks = staged(rows.mapInPandas(_measure, "doc_id long, part string, failed int, same binary"), "filter_failures")
    firsts = marks.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return marks.join(firsts, ["doc_id", "same"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("failed"))


def survival_words(failed: np.ndarray) -> np.ndarray:
    """For each document the word whose bit S says whether it passes all filters in S."""
    subsets = np.arange(SUBSETS)
    table = [sum(1 << int(s) for s in subsets[(subsets & own) == 0]) for own in range(SUBSETS)]
    return np.array(table, np.uint32)[failed]


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate((odd ^ c, words[3 * third :]))
        for word in words:
            counts += weight * ((int(word) >> np.arange(SUBSETS)) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _count_survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[tuple[str, str], np.ndarray] = {}
    for batch in batches:
        batch["word"] = survival_words(batch["failed"].to_numpy())
        for part, rows in batch.groupby("part"):
            for label in LABELS:
                words = rows["word"] if label == "kept" else rows["word"][rows[label]]
                sums[part, label] = sums.get((part, label), 0) + positional_counts(words.to_numpy())
    for (part, label), counts in sums.items():
        yield pd.DataFrame({"part": part, "label": label, "subset": np.arange(SUBSETS), "n": counts})


def subset_survivors(rows: DataFrame) -> DataFrame:
    """For each part the survivors of all subsets of filters, as arrays: of all documents
    (``kept``), the good and the toxic ones. rows: part, failed, good, toxic."""
    counts = rows.select("part", "failed", "good", "toxic").mapInPandas(_count_survivors, "part string, label string, subset int, n long")
    sums = counts.groupBy("part", "label", "subset").agg(F.sum("n").alias("n"))
    ordered = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.struct("subset", "n"))))["n"]
    return sums.groupBy("part").agg(*[ordered(label).alias(label) for label in LABELS])


def order_steps(spark: SparkSession) -> DataFrame:
    """Each step of each order, numbered: the subset of filters applied before it and after it, the
    filter ``alone``, all ``others``, and what each subset's survivors add to the filter's
    removals over all orders (``shares``)."""
    n, rows = len(FILTERS), []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            alone = 1 << FILTERS.index(name)
            sizes = [(subset, (subset & ~alone).bit_count()) for subset in range(SUBSETS)]
            shares = [(-1 if subset & alone else 1) * factorial(size) * factorial(n - 1 - size) for subset, size in sizes]
            rows.append(("".join(order), step, before, before | alone, alone, (SUBSETS - 1) & ~alone, shares))
            before |= alone
    schema = "number int, filter_order string, step int, before int, after int, alone int, others int, shares array<long>"
    return spark.createDataFrame([(number, *row) for number, row in enumerate(rows)], schema)


def filter_audit(survivors: DataFrame) -> DataFrame:
    """One row for each part, order and step, from the survivors of all subsets."""
    n = lambda label, subset: F.get(label, F.col(subset) if isinstance(subset, str) else F.lit(subset))
    removed = lambda label: n(label, "before") - n(label, "after")
    numbered = survivors.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(factorial(len(FILTERS)) * len(FILTERS) - 1))))
    return numbered.join(F.broadcast(order_steps(survivors.sparkSession)), "number").select(
        "part", "filter_order", "step",
        n("kept", "after").alias("kept"),
        removed("kept").alias("removed"),
        (n("kept", 0) - n("kept", "alone") - removed("kept")).alias("redundant"),
        (n("kept", "others") - n("kept", SUBSETS - 1)).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.aggregate(F.zip_with("kept", "shares", lambda kept, share: kept * share), F.lit(0).cast("long"), lambda a, b: a + b).alias("shapley"),
    )


def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with whether their document is labelled ``good`` and ``toxic``."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    return rows.join(known, "doc_id", "left").withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)})


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit all orders of the five filters over all documents, for each language."""
    rows = labelled(filter_failures(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))
    return filter_audit(staged(subset_survivors(rows), "subset_survivors"))
