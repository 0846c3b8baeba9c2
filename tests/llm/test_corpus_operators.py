"""Corpus operators against plain versions of the same computation.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.llm import exact_top_k, language_model, mixing, near_duplicates, packing, quality_rules, sharding, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, failed int"
SYLLABLES = "ka lo mi ten ra su per do vi an el to".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts and odd ones: NULL, empty, blank, copies, one very long,
    and a column named like one that an operator adds."""
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(20, 300)) for _ in range(60)]
    long = sentence(rng, 9000)
    texts += [None, "", " \t\n", texts[0], texts[0], long, "one", "a b c d e f g h " * 9, "### $$$ " * 40, "Éa ß <|endoftext|> x's 12."]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_quality_measures(docs, nothing):
    for row in quality_rules.ledger(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert row.measures.n_words == len(words)
        assert row.measures.word_chars == sum(map(len, words))
        assert row.measures.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.measures.n_repeat_words == len(repeated)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {0, 63, 64, 65} <= {r.doc_id for r in kept.collect()}
    assert not {60, 61, 62, 67, 68} & {r.doc_id for r in kept.collect()}
    assert quality_rules.keep_good(nothing).count() == 0


def test_ablations_count_what_each_rule_removes(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed long")
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablations(rows, "base-1").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(rng, 60).split()
        if toxic := int(i % 4 == 0):
            words[rng.randrange(60)] = rng.choice(["zgub", "zgubka", "zgubten"])
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.filter("doc_id < 400"))
    scored = toxicity.score_toxicity(table.filter("doc_id >= 400"), model, "score").collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) >= 195
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.s < 0.7 for r in toxicity.score_toxicity(odd, model, "s").collect())
    assert toxicity.fit_toxicity(table, table.filter("toxic = 0")) is None


def test_toxicity_learns_expressions_of_single_texts(spark):
    rng = random.Random(10)
    rare = ["".join(rng.choices("bcdfghjkqwxz", k=7)) for _ in range(2400)]
    table = spark.createDataFrame([(i, f"ka lo {rare[i // 2] if i % 2 else 'mi'}", i % 2) for i in range(4800)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table)
    whole_words = toxicity.letter_grams(rare)[0].reshape(len(rare), 8)[:, 6]  # at the last of seven letters
    assert np.isin(whole_words, model.comparison.seen.keys).mean() >= 0.75


def plain_ratio(word, counts):
    """Toxic to ordinary log-likelihood of a word, from counts of text grams (ordinary, toxic)."""
    known = {gram[i:] for gram in counts for i in range(len(gram))}
    preceded = Counter(gram[1:] for gram in known if len(gram) > 1)
    letters = sum(len(ending) == 1 for ending in preceded)

    def shared(ending):
        if not ending:
            return 1 / letters
        same = [n for other, n in preceded.items() if len(other) == len(ending) and other[:-1] == ending[:-1]]
        return max(preceded[ending] - 0.95, 0) / sum(same) + 0.95 * len(same) / sum(same) * shared(ending[1:])

    def likely(gram, side):
        same = [n[side] for other, n in counts.items() if other[:-1] == gram[:-1]]
        total = sum(same)
        left = 0.95 * sum(n > 0 for n in same) / total if total else 1
        own = max(counts[gram][side] - 0.95, 0) / total if total and gram in counts else 0
        return own, left

    ratio = 0
    for end in range(2, len(word) + 3):
        gram = f"^{word}$"[max(0, end - 8) : end]
        (own0, left0), (own1, left1) = likely(gram, 0), likely(gram, 1)
        p = shared(gram[1:]) if gram in counts else None
        ratio += np.log(left1 / left0) if p is None else np.log((own1 + left1 * p) / (own0 + left0 * p))
    return ratio


def test_letter_comparison_equals_a_plain_one():
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 10)))
    texts = [({word() for _ in range(30)}, side) for side in (0, 1, 1, 0)]
    counts = {}
    for words, side in texts:
        for w in words:
            for end in range(2, len(w) + 3):
                counts.setdefault(f"^{w}$"[max(0, end - 8) : end], [0, 0])[side] += 1
    batch = pd.DataFrame([(" ".join(words), side) for words, side in texts], columns=["text", "toxic"])
    rows = pd.concat(toxicity._count_grams([batch])).pivot_table(index="gram", columns="toxic", values="n", fill_value=0)
    grams = rows.index.to_numpy().view(np.uint64)
    order = np.argsort(grams)
    model = toxicity.Comparison.fit(grams[order], rows.to_numpy().T[:, order])
    words = [word() for _ in range(100)] + ["x", "漢字", "a"]
    assert model.words(words) == pytest.approx([plain_ratio(w, counts) for w in words], abs=1e-4)


def test_toxicity_of_no_documents_and_repeated_rows(spark):
    rows = [(i % 50, "ka lo mi " + ("zgub" if i % 50 % 2 else "ra"), i % 50 % 2) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.fit_toxicity(table.limit(0), table) is None
    assert toxicity.drop_toxic(table.limit(0), table).collect() == []
    kept = toxicity.drop_toxic(table.withColumnRenamed("toxic", "toxicity"), table)
    assert kept.columns == ["doc_id", "text", "toxicity"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i % 50 for i in range(100) if i % 2 == 0)


def test_packing_is_exact_and_gapless(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.packed_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts_of(docs).items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want = [(k, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))]
        assert sorted(by_doc[doc_id]) == want
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.packed_documents(nothing).count() == 0


def test_ids_of_words_equal_those_of_whole_texts():
    rng = random.Random(6)
    texts = ["".join(rng.choices("aéİßǅñ1٣e\u0301.,'- \n<|", k=12)) for _ in range(4000)] + ["İ.", "İstanbul, İ,", "a\u0307."]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokens(file.read())
    assert list(words.ids(texts)) == words.encode(texts)


def test_plain_words_skip_rewriting_and_splitting(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordTokens(file.read())
    texts, rewritten = ["plain words, others&&& and née."], set()
    want, encode = words.encode(texts), words.encode
    monkeypatch.setattr(words, "encode", lambda parts: rewritten.update(parts) or encode(parts))
    assert list(words.ids(texts)) == want
    assert rewritten == {",", "&&&", "née", "."}


def test_sequences_hold_the_ids(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, file.read(), 64, with_ids=True)
    rows = packing.sequences(packing.pack(pieces, 64)).collect()
    assert max(len(r.ids) for r in rows) <= 64
    assert sum(len(r.ids) for r in rows) == sum(r.length for r in pieces.collect())


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_plan(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choice([3, 7, rng.randint(1, 50), 50]) for _ in range(500))
    places, seen = {}, Counter()
    for length, rank, n, first, offset, each in packing.best_fit(dict(counts), 50):
        assert rank == seen[length]
        seen[length] += n
        for i in range(n):
            places.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert seen == counts
    for own in places.values():
        assert [o for o, _ in sorted(own)] == list(np.cumsum([0] + [n for _, n in sorted(own)])[:-1])
        assert sum(n for _, n in own) <= 50
    assert len(places) <= 1.05 * sum(k * v for k, v in counts.items()) / 50 + 1


def test_mix_reaches_targets(spark, nothing):
    rows = [(i, None if i % 3 == 0 else f"s{i % 3}", 1 + i % 40, 1.0 if i % 2 else 0.2) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    mixed = mixing.mix(sizes, mixing.mixing_plan(sizes), sizes["doc_id"], sizes["quality"]).collect()
    by_source = {}
    for r in mixed:
        by_source.setdefault(r.source, []).append(r)
    for own in by_source.values():
        assert abs(sum(r.size * r.mix.copies for r in own) - own[0].mix.target) <= 40
        assert max(r.mix.copies for r in own) <= 2
    assert sum(own[0].mix.target for own in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    share = lambda good: np.mean([r.mix.copies for r in by_source[None] if (r.quality == 1.0) == good])
    assert share(True) >= share(False)
    assert mixing.mixed_documents(nothing).count() == 0


def test_results_keep_columns_of_any_name(docs):
    named = docs.withColumns({name: F.lit(7) for name in ("_copy", "mix", "plan", "of", "_repeated", "same", "class_id")})
    for rows in (mixing.mixed_documents(named), near_duplicates.keep_one_of_each(named)):
        assert rows.columns == named.columns
        assert {(r["_copy"], r["mix"], r["of"], r["_repeated"]) for r in rows.collect()} == {(7, 7, 7, 7)}


def test_no_bin_holds_much_of_a_source(spark):
    rows = spark.range(20_000).select(mixing.key_bin(mixing.sampling_key(F.col("id"), F.lit(0.1))).alias("bin"))
    assert rows.groupBy("bin").count().agg(F.max("count")).first()[0] < 40


def test_shards_are_even_and_gapless(spark):
    rows = [(i, 1 + i % 97, zlib.crc32(str(i % 2000 if i % 3 == 0 else i).encode())) for i in range(20000)]
    rows += [(20000 + i, 50, 7) for i in range(10000)]  # one text that fills many shards
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, size long, text_key long")).collect()
    shards, homes = {}, {}
    for r in found:
        shards.setdefault(r.shard, []).append(r)
        homes.setdefault(r.text_key, set()).add(r.shard)
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert len(found) == len(rows) and len(shards) == 16
    assert max(sizes) <= 1.06 * min(sizes)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert all(len(h) == 1 for key, h in homes.items() if key != 7)
    assert sharding.shard(spark.createDataFrame([], "doc_id long, size long, text_key long")).count() == 0


def test_repeated_texts_stay_in_one_shard(spark):
    rows = [(i, 20, i) for i in range(8000)]
    for text in range(60):  # each up to a fifth of a shard
        rows += [(10_000 * (text + 1) + i, 20, -text) for i in range(10 * (text % 20 + 1))]
    table = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, size long, text_key long, rank string")
    found = sharding.shard(table)
    assert found.columns == [*table.columns, "shard", "slot"]
    found = found.collect()
    homes, sizes = {}, {}
    for r in found:
        assert r["rank"] == "kept"
        homes.setdefault(r.text_key, set()).add(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert len(found) == len(rows) and all(len(own) == 1 for own in homes.values())
    assert len(sizes) == 16 and max(sizes.values()) <= 1.06 * min(sizes.values())


def test_near_duplicates(spark, docs, nothing):
    rng = random.Random(3)
    texts = [sentence(rng, 200) for _ in range(40)]
    near = [" ".join([*t.split()[:100], "changed", *t.split()[101:]]) for t in texts[:20]]
    far = [" ".join([*t.split()[:100], *sentence(rng, 100).split()]) for t in texts[20:]]
    table = spark.createDataFrame(list(enumerate(texts + near + far)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(table).collect()}
    assert classes == {i: i % 40 for i in [*range(20), *range(40, 60)]}
    kept = near_duplicates.keep_one_of_each(docs)
    assert {r.doc_id for r in kept.collect()} == set(texts_of(docs)) - {63, 64}
    assert near_duplicates.keep_one_of_each(nothing).count() == 0


def test_long_texts_are_compared_in_full_at_the_threshold(spark):
    rng = random.Random(8)
    rows = []
    for i in range(12):  # texts of 900 runs: 800 shared ones make 0.8, one less doesn't
        words, shared = sentence(rng, 904).split(), 804 - i % 2
        rows += [(i, " ".join(words)), (100 + i, " ".join([*words[:shared], *sentence(rng, 904 - shared).split()]))]
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i + n: i for i in range(0, 12, 2) for n in (0, 100)}


def test_similar_pairs_within_a_family_that_shares_a_passage(spark):
    rng = random.Random(9)
    passage, texts = sentence(rng, 261), []
    for _ in range(150):  # 300 runs each: pairs share 270, which makes 0.82, all others 257, which makes 0.75
        pair = f"{passage} {sentence(rng, 13)}"
        texts += [f"{pair} {sentence(rng, 30)}" for _ in range(2)]
    rng.shuffle(texts)
    units = [set(near_duplicates.weight_units(t).tolist()) for t in texts]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    want = {i: j for j in range(300) for i in range(j, 300) if i != j and alike(units[i], units[j])}
    want |= {j: j for j in want.values()}
    assert len(want) == 300
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(table).collect()} == want


def test_sketch_similarity():
    rng = np.random.default_rng(4)
    both, a, b = (np.unique(rng.integers(0, 2**32, n, dtype=np.uint32)) for n in (4000, 500, 500))
    sketch = lambda x: np.sort(x)[: near_duplicates.SKETCH].astype("<u4").tobytes()
    assert near_duplicates.sketch_similarity(sketch(np.concatenate((both, a))), sketch(np.concatenate((both, b)))) == pytest.approx(0.8, abs=0.06)
    assert near_duplicates.sketch_similarity(sketch(both[:80]), sketch(both[:100])) == 0.8


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(700, 6)), 1)
    vectors[100:140] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, []), (904, [float("inf")] * 6), (1000, [0.0] * 6)]
    whole = exact_top_k.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    known = {r.vec_id: np.array(r.vector) for r in whole.collect()}
    assert set(known) == {*range(700), 1000}
    found = exact_top_k.top_k(whole, whole["vec_id"] % 100 == 0).collect()
    want = []
    for q in [i for i in known if i % 100 == 0]:
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:10]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_language_model_beats_word_counts(spark, docs, nothing):
    rng = random.Random(6)
    tongues = [[a + b for a in "b d g".split() for b in "aeiou"], [a + b for a in "k p t".split() for b in "aeiou"]]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=200))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r for r in language_model.score_documents(table, table["doc_id"] % 10 < 2).collect() if r.held_out]
    assert all(r.score > r.base_score for r in found)
    odd = {r.doc_id: r for r in language_model.score_documents(docs, docs["doc_id"] == 65).collect()}
    assert odd[60].n_tokens == odd[61].n_tokens == odd[62].n_tokens == 1
    assert odd[60].score == pytest.approx(odd[61].score)
    assert all(np.isfinite(r.score) and r.score < 0 for r in odd.values())
    assert language_model.score_documents(nothing, nothing["doc_id"] == 0).count() == 0
