"""The audit of filter orders against applying the filters one after another.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from courtside.llm import filter_audit as fa

DOCS = "doc_id long, text string, lang string, good int, part string"
LABELS = "doc_id long, quality int, toxic int"


def failed(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, t, *_ in rows),
    }


def plain_audit(rows, labels):
    out = {}
    marks = [(lang or "", failed(doc_id, text or "", rows), labels.get(doc_id, (0, 0))) for doc_id, text, lang, *_ in rows]
    for part in {lang for lang, *_ in marks}:
        own = [(marked, label) for lang, marked, label in marks if lang == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                total[name] += len(gone)
                fails = [d for d in own if d[0][name]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(sum(d[0].values()) == 1 for d in fails),
                    sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(80):
        text = " ".join(rng.choices(words[: rng.choice([40, 400])], k=rng.choice([150, 199, 200, 300])))
        text = text.upper() if rng.random() < 0.3 else text
        texts.append(text + rng.choice(["", "", " #", "\x0b|\n", " é"]))
    texts += [texts[0]] * 6 + [texts[5]] * 3 + [None, "", "", " \t\n", "word " * 60_000]
    out = [(i, t, rng.choice(["en", "de", None, ""]), 7, "x") for i, t in enumerate(texts)]
    rng.shuffle(out)
    return [*out, (None, texts[0], "en", 7, "x"), (3, texts[0], "fr", 7, "x"), (3, texts[3], "fr", 7, "x")]


def test_audit_equals_filtering_in_every_order(spark, rows):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 90, 2)} | {1: (None, 1)}
    label_rows = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(0, None, None), (None, 1, 1), (9999, 1, 1)], LABELS)
    marks = fa.labelled(fa.filter_failures(spark.createDataFrame(rows, DOCS).repartition(5)), label_rows)
    found = fa.filter_audit(fa.subset_survivors(marks)).collect()
    expected = plain_audit(rows, labels)
    assert len(found) == len(expected) == 4 * 600
    for row in found:
        assert list(row)[3:] == expected[row.part, row.filter_order, row.step], row


def test_carry_save_counts_equal_plain_ones():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert fa.positional_counts(words).tolist() == [int((words >> np.uint32(bit) & np.uint32(1)).sum()) for bit in range(32)]


def test_no_documents(spark):
    marks = fa.labelled(fa.filter_failures(spark.createDataFrame([], DOCS)), spark.createDataFrame([], LABELS))
    assert fa.filter_audit(fa.subset_survivors(marks)).collect() == []
