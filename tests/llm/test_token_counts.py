"""Token counts of chunked texts against encoding the texts whole. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from courtside.llm import token_counts as tc

DOCS = "doc_id long, text string, row string, n_tokens string"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tc.MODEL), "rb") as file:
        return file.read()


def texts():
    rng = random.Random(5)
    letters = "etaoin shrdlu  ETA.,\n\té漢字ß😀▁<s>0123456789"
    out = ["".join(rng.choices(letters, k=rng.randint(1, 900))) for _ in range(60)]
    out += [" ".join(rng.choices(["the", "people", "internationalisation", "of", "Übergröße"], k=rng.randint(50, 300))) for _ in range(30)]
    # no place to cut safely: one letter, spaces, digits and unknown characters only
    out += [unit * n for unit in ("a", " ", "aaab", "7", "͸", "ab ") for n in (63, 64, 65, 700, 1111)]
    return [*out, None, "", " ", "</s><unk><0x0A>", "the people " * 20_000]


def test_chunked_counts_equal_whole_ones(spark, model):
    rows = [(i, text, "x", "y") for i, text in enumerate(texts())]
    rows += [rows[70], rows[70], (70, "another long text " * 9, "x", "y"), (None, "no id " * 40, "x", "y"), (None, "no id " * 41, "x", "y")]
    whole = SentencePieceProcessor(model_proto=model)
    expected = sorted((str(i), len((t or "").encode()), len(whole.encode(t or ""))) for i, t, *_ in rows)
    found = tc.count_tokens(spark.createDataFrame(rows, DOCS).repartition(3), model, chunk=64, overlap=16).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected


def test_default_chunks_and_no_documents(spark, model):
    long = " ".join(f"{i} passages" for i in range(40_000))
    whole = SentencePieceProcessor(model_proto=model)
    found = tc.count_tokens(spark.createDataFrame([(1, long, "x", "y")], DOCS), model).collect()
    assert [tuple(r) for r in found] == [(1, len(long), len(whole.encode(long)))]
    assert tc.count_tokens(spark.createDataFrame([], DOCS), model).collect() == []
