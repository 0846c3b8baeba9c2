"""Pack tokenised documents into sequences of bounded length by best fit.

Each document becomes its tokens and one end token. Documents longer than a
sequence are cut into full sequences and a rest; no other document is cut.
Every piece then goes where it fits best: into the open sequence whose gap
is the smallest one that still holds it.

Pieces of one length are interchangeable, and so are sequences with equal gaps.
The sweeps therefore match runs, not rows: documents and gaps are sorted by
size, the longest documents look up the next larger gap, ranks decide who gets
a place where more want it than there are, gaps are updated, and the next sweep
follows. A run is a few numbers and there are at most as many lengths as a
sequence has tokens, so the plan's size does not follow the corpus. Spark counts
the lengths, ranks the pieces of each length (split over many tasks, as one
length may hold a third of all rows) and looks their places up in the plan.

NULL and empty texts are a single end token. Repeated documents are packed each
on its own. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged, staged_texts

CAPACITY = 2048
END = np.zeros(1, "<u4").tobytes()
MARKS = string.punctuation.encode()
CACHED_WORDS = 500_000
RANKED_TOGETHER = 1_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids of whole texts, put together from those of their words.

    The tokenizer drops white space and encodes each word by itself, so a word
    is encoded once and then looked up; ids are kept as little-endian bytes.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        batch = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoded.ids, "<u4").tobytes() for encoded in batch]

    def ends_in_letter(self, word: bytes) -> bool:
        """What counts is the letter as the tokenizer rewrites it: a word may end in an accent, which is none."""
        rewrite = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer and not word.isascii() else str
        return rewrite(word.decode())[-1:].isalpha()

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words not met before. Closing marks are tokens of their own after
        a letter, so such a word is put together from the word and the marks. Plain letters are
        neither rewritten nor split, so they go to the tokenizer's model directly."""
        stems = {word: word.rstrip(MARKS) for word in words if word[-1] in MARKS}
        stems = {word: stem for word, stem in stems.items() if self.ends_in_letter(stem)}
        parts = {*(words - stems.keys()), *stems.values(), *(word[len(stem) :] for word, stem in stems.items())}
        new = {part for part in parts if part not in self.known}
        plain = {part for part in new if part.isascii() and part.isalpha()}
        model, others = self.tokenizer.model, list(new - plain)
        found = {part: np.array([token.id for token in model.tokenize(part.decode())], "<u4").tobytes() for part in plain}
        found |= zip(others, self.encode([part.decode() for part in others]), strict=True)
        ids = lambda part: found[part] if part in found else self.known[part]
        found |= {word: ids(stem) + ids(word[len(stem) :]) for word, stem in stems.items()}
        if len(self.known) + len(found) <= CACHED_WORDS:
            self.known |= found
        return found

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            raw = (text or "").encode()
            if b"<|" in raw:  # the name of a special token, which is one only as it is written
                yield self.encode([text])[0]
                continue
            words = raw.lower().split()
            found = list(map(self.known.get, words))
            if None in found:
                new = self.learn({word for word, ids in zip(words, found, strict=True) if ids is None})
                found = [new[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
            yield b"".join(found)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of each document (doc_id, text): where they start, their length and
    checksum, and with ``with_ids`` the token ids. ``vocabulary`` is the tokenizer's JSON."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = WordTokens(vocabulary)  # and not kept: workers outlive their tasks, and so would the words
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokens.ids(batch["text"]), strict=True):
                ids += END
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), *([np.frombuffer(own, "<u4")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids array<int>" * with_ids)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, pieces, first sequence, offset, pieces in each sequence).

    counts: how many pieces have each length.
    """
    plan, opened = [], 0
    gaps: dict[int, list[tuple[int, int, int]]] = {}  # by free tokens: first sequence, number, offset
    sizes: list[int] = []

    def release(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n, capacity - gap))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect_left(sizes, length)
            if successor == len(sizes):  # no gap holds it
                new = -(-left // (capacity // length))
                release(capacity, opened, new)
                opened += new
                continue
            gap = sizes[successor]
            first, n, offset = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[successor]
            each = min(gap // length, left)
            used = min(n, left // each)
            plan.append((length, rank, used * each, first, offset, each))
            rank, left = rank + used * each, left - used * each
            release(gap - each * length, first, used)
            release(gap, first + used, n - used)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    spark = pieces.sparkSession
    plan = spark.createDataFrame(best_fit(counts, capacity), "length long, first_rank long, pieces long, first_sequence long, first_offset long, each long")

    groups = -(-sum(counts.values()) // RANKED_TOGETHER) * 16
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").count()
    starts = staged(sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")), "packing_ranks")
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("_within", within).join(starts, ["length", "_group"]).withColumn("_rank", F.col("_start") + F.col("_within"))

    nth = F.col("_rank") - F.col("first_rank")
    found = (ranked["length"] == plan["length"]) & (nth >= 0) & (nth < F.col("pieces"))
    return ranked.join(F.broadcast(plan), found).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * ranked["length"]).cast("long").alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Training sequences from packed pieces with ids: sequence_id, doc_ids and ids."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(placed.alias("p")).select("sequence_id", F.col("p.doc_id").alias("doc_ids"), F.flatten("p.ids").alias("ids"))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's pieces and their places in the packed sequences."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    return pack(staged_texts(token_pieces(docs, vocabulary), "packing_pieces"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
