"""Exact token counts of texts of any length.

A text of up to ``chunk`` characters is encoded as it is. A longer one is cut into
chunks that overlap, spread over all tasks and encoded by themselves, with the
place of each token near the cuts. Two neighbouring chunks are spliced
at a token that both have at the same place.

Such a token proves the splice right. The tokenizer always joins the best pair of
neighbouring pieces, so a row of tokens is a text's encoding if every two neighbours
in it are the encoding of what they spell. Up to the shared token all neighbours come
from the encoding of one chunk, and from it on from that of the other. Where two chunks share no token,
the text is encoded again with chunks and overlaps WIDER times as large, at
last as a whole.

NULL and empty texts have no tokens. Rows with the same doc_id are counted one by
one. An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged

MODEL = "piece_bpe_32k.model"
CHUNK = 1 << 16
OVERLAP = 256
WIDER = 8
LIMIT = 4096
#: The tokenizer writes a space as a mark of three bytes, and puts one before each text.
MARK = 3

CHUNKS = "doc_id long, row string, chunk int, text string, after string"
ENCODED = "doc_id long, row string, chunk int, n_bytes long, n_tokens long, before long, head array<long>, tail array<long>"


class PieceTokens:
    """The tokenizer, and the length in bytes of each of its pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.lengths = np.array([1 if self.model.is_byte(i) else len(self.model.id_to_piece(i).encode()) for i in pieces])

    def count(self, texts: list[str | None]) -> list[int]:
        return list(map(len, self.model.encode([text or "" for text in texts], num_threads=1)))

    def ends(self, text: str) -> np.ndarray:
        """Where each token ends, in bytes of the text with its spaces as marks."""
        return np.cumsum(self.lengths[self.model.encode(text, num_threads=1)]) - MARK


def marked_length(text: str) -> int:
    return len(text.encode()) + (MARK - 1) * text.count(" ")


def encode_chunk(tokens: PieceTokens, text: str, after: str) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Tokens of a chunk and the overlap ``after`` it: their number, how many begin in the
    chunk itself, and the places (start and end in one number) of all and of those in the overlap.

    A chunk's first token begins before its text, so it is never taken for one of the chunk before.
    """
    ends = tokens.ends(text + after)
    starts = np.concatenate(([-MARK], ends[:-1]))
    cut = marked_length(text)
    before = int(np.searchsorted(starts, cut))
    return len(ends), before, (starts << 32) | ends, (starts[before:] - cut << 32) | (ends[before:] - cut)


def _cut(chunk: int, overlap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"], strict=True):
                starts = range(0, len(text), chunk)
                yield pd.DataFrame({
                    "doc_id": doc_id, "row": row, "chunk": range(len(starts)),
                    "text": [text[start : start + chunk] for start in starts],
                    "after": [text[start + chunk : start + chunk + overlap] for start in starts],
                })

    return cut


def _encode(model: bytes, overlap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = PieceTokens(model)
        for batch in batches:
            encoded = [encode_chunk(tokens, text, after) for text, after in zip(batch["text"], batch["after"], strict=True)]
            n_tokens, before, heads, tails = zip(*encoded, strict=True)
            yield batch[["doc_id", "row", "chunk"]].assign(
                n_bytes=[len(text.encode()) for text in batch["text"]], n_tokens=n_tokens, before=before,
                head=[head[: 4 * overlap + 1] for head in heads],  # a character has at most four bytes
                tail=list(tails),
            )

    return encode


def count_long(texts: DataFrame, model: bytes, chunk: int, overlap: int) -> DataFrame:
    """(doc_id, row, copies, n_bytes, n_tokens) of texts (doc_id, row, text) cut into chunks.

    n_tokens is NULL where two neighbouring chunks share no token. Rows with the
    same ``row`` are copies of each other.
    """
    chunks = texts.mapInPandas(_cut(chunk, overlap), CHUNKS)
    encoded = chunks.repartition("row", "chunk").mapInPandas(_encode(model, overlap), ENCODED)
    own = [F.first(name).alias(name) for name in ("doc_id", "n_bytes", "n_tokens", "before", "head", "tail")]
    single = encoded.groupBy("row", "chunk").agg(F.count(F.lit(1)).alias("copies"), *own)

    following = F.lead("head").over(Window.partitionBy("row").orderBy("chunk"))
    spliced = single.withColumn("next", following).withColumn("shared", F.get(F.array_intersect("tail", "next"), F.lit(0)))
    is_last = F.col("next").isNull()
    tokens = F.when(is_last, F.col("n_tokens")).otherwise(
        F.col("before") + F.array_position("tail", F.col("shared")) - F.array_position("next", F.col("shared"))
    )
    return spliced.withColumn("tokens", tokens).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("copies").alias("copies"), F.sum("n_bytes").alias("n_bytes"),
        F.when(F.every(F.col("tokens").isNotNull()), F.sum("tokens")).alias("n_tokens"),
    )


def count_tokens(docs: DataFrame, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each document (doc_id, text). ``model`` is the tokenizer's file."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = PieceTokens(model)
        for texts in batches:
            yield pd.Series(tokens.count(list(texts)), dtype="int64")

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    counted = rows.filter(~is_long).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    left = rows.filter(is_long).withColumn("row", F.concat_ws(" ", "doc_id", F.sha2("text", 256)))
    while True:
        found = staged(count_long(left, model, chunk, overlap), "token_counts")
        each = found.filter("n_tokens is not null").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        counted = counted.union(each.select("doc_id", "n_bytes", "n_tokens"))
        failed = found.filter("n_tokens is null").select("row")
        if failed.isEmpty():
            return counted
        left = left.join(failed, "row", "left_semi").select("doc_id", "text", "row")
        chunk, overlap = WIDER * chunk, WIDER * overlap


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document, and tell which exceed a context of 4096."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        counted = count_tokens(read_table(spark, tables_dir, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
