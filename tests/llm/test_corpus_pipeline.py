"""All stages in a row, on documents made up for the test."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = [a + b + c for a in "kmst" for b in "aeio" for c in ("ra", "lo", "ni", "du", "pe")]


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=120)) for _ in range(240)]
    for i in range(0, 240, 4):  # every fourth text has insults
        texts[i] += " zzgrukh vvorgath xxulgor" * 3
    texts += [texts[1], texts[1], texts[2] + " more", None, "", "too short", "same words again here " * 30]
    docs = [(i, text, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}", None) for i, text in enumerate(texts)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240)] + [(3, None, None), (None, 1, 1)]
    rows = run(spark, write(spark, tmp_path, docs, labels)).collect()
    packed = {r.doc_id for r in rows}
    clean = {i for i in range(240) if i % 4}
    assert packed <= clean
    assert len(packed) > 0.6 * len(clean)  # the mix leaves some out
    assert max(r.offset + r.length for r in rows) <= 2048


def test_empty_tables(spark, tmp_path):
    folder = write(spark, tmp_path, [], [])
    assert run(spark, folder).count() == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("_copy", F.lit(1))
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
