"""Hard negatives against comparing all pairs. All vectors and labels are made up."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<double>, label int, rank int, block int"


def plain(rows, is_anchor):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, label) or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = min(usable.get(vec_id, (vector, label)), (vector, label))
    whole = {i: ([math.floor(256 * x) for x in vector], label) for i, (vector, label) in usable.items()}
    out = []
    for anchor in filter(is_anchor, whole):
        vector, label = whole[anchor]
        scores = {i: sum(map(int.__mul__, vector, other)) for i, (other, _) in whole.items() if len(other) == len(vector)}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if whole[i][1] == label and i != anchor][:5]:
            band = [i for i in order if whole[i][1] != label and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            out += [(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(band[:3], 1)]
    return sorted(out)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 70)
    monkeypatch.setattr(hn, "TOGETHER", 3)
    rng = random.Random(2)
    vector = lambda: [rng.gauss(0, 0.3) for _ in range(6)]
    rows = [(i, vector(), rng.randint(0, 3), 0, 0) for i in range(300)]
    same = vector()
    rows += [(i, same, i % 2, 0, 0) for i in range(300, 380)]  # ties
    rows += [(400, None, 1, 0, 0), (401, [], 1, 0, 0), (402, [None] * 6, 1, 0, 0), (403, [math.nan] * 6, 1, 0, 0), (404, [math.inf] * 6, 1, 0, 0)]
    rows += [(410, vector(), None, 0, 0), (None, vector(), 1, 0, 0), (420, [0.0] * 6, 1, 0, 0), (440, vector()[:3], 0, 0, 0), (441, vector()[:3], 0, 0, 0)]
    rows += [rows[0], (20, vector(), 3, 0, 0)]
    found = hn.hard_negatives(spark.createDataFrame(rows, ROWS).repartition(4), F.col("vec_id") % 20 == 0)
    expected = plain(rows, lambda i: i % 20 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_wide_components(spark):
    """Sums of over 53 bits, almost 64 bits, and beyond."""
    for size in (1e5, 3e6, 1e13):
        rows = [(i, [size * math.sin(7 * i + j) for j in range(4)], i % 2, 0, 0) for i in range(60)]
        expected = plain(rows, lambda i: i % 10 == 0)
        if size < 1e8:
            found = hn.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
            assert sorted(map(tuple, found.collect())) == expected
        whole = np.array([[math.floor(256 * x) for x in row[1]] for row in rows])
        exact = (whole.astype(object) @ whole.astype(object).T).clip(-(2**63), 2**63 - 1)
        assert (hn.packed_scores(whole, whole) == exact).all()


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 20 == 0).collect() == []
