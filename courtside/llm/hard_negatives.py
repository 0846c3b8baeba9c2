"""Hard negatives for contrastive training, by exact packed products.

An anchor's positives are the rows of its own label that score highest with it.
For each positive the hard negatives are the highest-scoring rows of other
labels whose score lies in a band below the positive's: close enough to teach
something, and not so close that the label is likely wrong.

Scores are inner products of whole numbers and exact. Several candidates are packed into
one (Kronecker substitution): their components, made non-negative by a bias, stand in
separate fields of one wide integer, which is multiplied once by each of the anchor's
components. The fields are as wide as the largest possible sum, so none runs
into the next, and the bias is taken off again when they are unpacked. Wide
integers are doubles while their 53 bits hold a field, since these multiply
fastest, and integers of any size beyond.

Rows are dealt into blocks by a hash of their id, and each block of candidates meets each
block of anchors, so no label and no repeated vector makes one task larger. A
task sends on only what its best rows could still add to the result.

Rows with a NULL id, label or vector, an empty vector, or a NULL or non-finite
component take no part, and vectors only meet those of their own length. Rows that
share an id count once. Ties go to the smaller id. Scores outside 64 bits count as the
nearest number inside. Anchors without positives, and positives without
negatives in their band, give no rows, and so does an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores from 50 % to 95 % of its positive.
BAND = (50, 95)
BLOCK = 8192
TOGETHER = 128
WIDE_FIELDS = 64


def packed_scores(candidates: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner product of each anchor with each candidate (rows of int64)."""
    low, anchor_low = int(candidates.min()), int(anchors.min())
    dims = candidates.shape[1]
    width = max(1, (dims * (int(candidates.max()) - low) * (int(anchors.max()) - anchor_low)).bit_length())
    number, fields = (float, 53 // width) if width <= 53 else (object, WIDE_FIELDS)
    exact = np.int64 if number is float else object

    size = -(-len(candidates) // fields)
    biased = np.zeros((size * fields, dims), exact)
    biased[: len(candidates)] = candidates.astype(exact) - low
    packed = sum(biased[i * size : (i + 1) * size] << (i * width) for i in range(fields))
    factors = anchors.astype(exact) - anchor_low
    products = (factors.astype(number) @ packed.astype(number).T).astype(exact)
    scores = np.concatenate([products >> (i * width) & ((1 << width) - 1) for i in range(fields)], axis=1)[:, : len(candidates)]

    sums = candidates.astype(exact).sum(axis=1) * anchor_low + factors.sum(axis=1)[:, None] * low
    scores = scores + sums
    return scores if number is float else np.clip(scores, -(2**63), 2**63 - 1)


def best(scores: np.ndarray, allowed: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``top`` highest allowed scores of each row, ties to
    the column further left."""
    n = scores.shape[1]
    if max(abs(int(scores.min())), abs(int(scores.max()))) >= 2**62 // n:
        scores = scores.astype(object)
    lowest = (int(scores.min()) - 1) * n
    ranked = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), lowest)
    ranked = np.partition(ranked, max(n - top, 0), axis=1)[:, max(n - top, 0) :]
    row, place = np.nonzero(ranked != lowest)
    key = ranked[row, place]
    return row, (n - 1 - key % n).astype(np.int64), (key // n).astype(np.int64)


def _pairs(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate([part[i] for part in found] or [np.zeros(0, np.int64)]) for i, name in enumerate(names)})


def _blocks(candidates: pd.DataFrame, anchors: pd.DataFrame):
    """The scores of all candidates, by id, with some anchors at a time."""
    if candidates.empty or anchors.empty:
        return
    candidates = candidates.sort_values("vec_id")
    vectors, ids, labels = np.stack(candidates["vector"].to_list()), candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    for start in range(0, len(anchors), TOGETHER):
        some = anchors.iloc[start : start + TOGETHER]
        same = some["label"].to_numpy()[:, None] == labels
        yield some, ids, same, packed_scores(vectors, np.stack(some["vector"].to_list()))


def _find_positives(top: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def find(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, ids, same, scores in _blocks(candidates, anchors):
            own = some["vec_id"].to_numpy()
            row, column, score = best(scores, same & (own[:, None] != ids), top)
            found.append((own[row], ids[column], score))
        return _pairs(found, ["anchor_id", "positive_id", "positive_score"])

    return find


def _find_negatives(top: int, band: tuple[int, int]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def find(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, ids, same, scores in _blocks(candidates, anchors):
            own, positives = some["vec_id"].to_numpy(), some["positives"].to_list()
            for nth in range(max(map(len, positives))):
                has = np.flatnonzero([len(p) > nth for p in positives])
                positive_id = np.array([positives[i][nth]["positive_id"] for i in has])
                positive_score = np.array([positives[i][nth]["positive_score"] for i in has])
                # whole-number bounds of 100 * score between the band's shares of the positive's
                low, high = (np.array([f(int(p)) for p in positive_score]) for f in (lambda p: -(-band[0] * p // 100), lambda p: band[1] * p // 100))
                allowed = ~same[has] & (scores[has] >= low[:, None]) & (scores[has] <= high[:, None])
                row, column, score = best(scores[has], allowed, top)
                found.append((own[has][row], positive_id[row], positive_score[row], ids[column], score))
        return _pairs(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find


def labelled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector, label) with whole components, of the rows (vec_id, embedding, label) that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
    whole = F.transform("first.embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    single = usable.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("first"))
    return single.select("vec_id", whole.alias("vector"), F.col("first.label").alias("label"))


def meet(candidates: DataFrame, anchors: DataFrame, find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``find`` gives for each block of candidates and each block of anchors."""
    blocks, anchor_blocks = (max(1, -(-rows.count() // BLOCK)) for rows in (candidates, anchors))
    deal = lambda count: F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = candidates.withColumns({"length": F.size("vector"), "block": deal(blocks)}).withColumn("anchor_block", every(anchor_blocks))
    right = anchors.withColumns({"length": F.size("vector"), "anchor_block": deal(anchor_blocks)}).withColumn("block", every(blocks))
    keys = ["length", "block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(find, schema)


def ranked(rows: DataFrame, keys: list[str], side: str, top: int) -> DataFrame:
    """The ``top`` rows of each key by ``side``'s score, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col(f"{side}_score").desc(), f"{side}_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the
    anchors among ``rows`` (vec_id, embedding, label)."""
    vectors = staged(labelled_vectors(rows), "labelled_vectors")
    anchors = vectors.filter(is_anchor)
    near = ranked(meet(vectors, anchors, _find_positives(positives), "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = staged(anchors.join(near, "vec_id"), "anchors_with_positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = ranked(meet(vectors, anchors, _find_negatives(negatives, band), schema), ["anchor_id", "positive_id"], "negative", negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
