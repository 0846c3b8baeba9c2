"""Exact inner-product search by Fagin's threshold algorithm.

Vectors are dealt into blocks, and each block of vectors meets each block of
queries. A block keeps one list for each dimension, sorted by the component. For
a query, all lists are read from the end that raises its score, a few places at
a time; every vector met is scored in full. No vector still unmet can score
more than the components last read would together, so once the kth best score
is above that bound the search of the block is over. The best of all
blocks are then ranked.

Components are turned into whole numbers, floor(SCALE * x), so scores are exact.
Ties go to the smaller id. Vectors that are NULL, empty, or hold a NULL or
non-finite component take no part; vectors are only compared with queries of their
own length. Rows that share an id count once. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged

SCALE = 1024
TOP = 10
BLOCK = 8192
QUERY_BLOCK = 1024
STEP = 32


class SortedLists:
    """A block of vectors with its lists, one for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.ascending = np.argsort(self.vectors, axis=0, kind="stable")

    def search(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` best vectors, the query's own left out."""
        size, used = len(self.ids), np.flatnonzero(query)
        if not len(used):  # every score is 0, and the ids are sorted
            found = self.ids[: top + 1][self.ids[: top + 1] != query_id][:top]
            return found, np.zeros(len(found), np.int64)
        rising, seen = query[used] > 0, self.ids == query_id
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, size, STEP):
            places = np.arange(start, min(start + STEP, size))[:, None]
            met = self.ascending[np.where(rising, size - 1 - places, places), used]
            new = np.unique(met[~seen[met]])
            seen[new] = True
            best = np.concatenate((best, new))
            scores = np.concatenate((scores, self.vectors[new] @ query))
            ranked = np.lexsort((best, -scores))[:top]
            best, scores = best[ranked], scores[ranked]
            bound = self.vectors[met[-1], used] @ query[used]
            if seen.all() or (len(best) == top and scores[-1] > bound):
                break
        return self.ids[best], scores


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame, top: int) -> pd.DataFrame:
    found = []
    if len(vectors) and len(queries):
        lists = SortedLists(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_list()).astype(np.int64))
        for query_id, query in zip(queries["vec_id"], queries["vector"], strict=True):
            ids, scores = lists.search(query_id, np.asarray(query, np.int64), top)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) with whole components, of the rows (vec_id, embedding) that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    usable = rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
    return usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select("vec_id", whole.alias("vector"))


def top_k(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` best vectors for each query: query_id, rank, vec_id, score."""
    n, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    deal = lambda count: F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    length = F.size("vector").alias("length")
    left = vectors.select("vec_id", "vector", length, deal(blocks).alias("block"), every(query_blocks).alias("query_block"))
    right = vectors.filter(is_query).select("vec_id", "vector", length, deal(query_blocks).alias("query_block"), every(blocks).alias("block"))
    keys = ["length", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _search_block(a, b, top), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def exact_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = staged(whole_vectors(read_table(spark, tables_dir, "embeddings")), "whole_vectors")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
