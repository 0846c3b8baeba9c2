"""Toxicity scores from two class-conditional Kneser-Ney models.

Words are spelled letter by letter: each class, toxic and ordinary, has its
own counts of what follows the last ``ORDER - 1`` letters of a word. What a
class has not seen is smoothed through lower-order continuation counts that
both classes share, so a rare expression counts for a class only as far as
that class' own texts bear it out, and an unknown one counts for neither.

A text's toxic and ordinary log-likelihood are compared by length: over the whole text,
and, since a few insults make a long text toxic, over its most toxic passage and over the
words that tell the classes apart. A logistic curve fitted on labelled texts turns these
into one score. Every word of every text is scored; memory is one batch.

The models are fitted on a bounded sample of the labelled texts (at most about
``max_labelled`` of each class, chosen by a hash of doc_id), so their tables
have a size that does not follow the corpus, and are sent to every task. A gram is one
64-bit number with a byte for each letter (letters beyond Latin-1 share
the 252 codes there are), and the tables are sorted arrays of these numbers.

NULL and empty texts hold no words: their comparison is 0 and they get the
score that the curve gives a text without evidence. Labels other than 0 and 1,
and labels without a document, are left out. Rows that share a doc_id are each
scored by their own text and learned from with the id's highest label. Without texts
of both classes there is nothing to compare and every score is 0. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import fold, free_name, read_table, staged

ORDER = 8
PASSAGE = 4
CLEAR = 2.0
INPUTS = 3
DISCOUNT = 0.95
MAX_LABELLED = 3000
THRESHOLD = 0.7
CACHED_WORDS = 100_000
LETTER = np.uint64(8)  # bits


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def letter_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's letters, its end included, each with up to ORDER - 1 letters before it;
    and the number of the word that each belongs to. The last letter is the lowest byte."""
    spelled = np.frombuffer("".join([f"\2{word}\3" for word in words]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letters = np.where(spelled < 256, np.maximum(spelled, 1), 4 + spelled * np.uint64(2654435761) % 252)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    before = np.arange(len(letters)) - np.repeat(starts, lengths)
    grams = letters.copy()
    for back in range(1, ORDER):
        grams[back:] |= np.where(before[back:] >= back, letters[:-back] << (LETTER * np.uint64(back)), 0)
    return grams[before > 0], np.repeat(np.arange(len(words)), lengths - 1)


def last_letters(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64((1 << (8 * n)) - 1)


def shared_probabilities(grams: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probability of each gram's last letter after the letters
    between its first and its last, by how many letters precede each ending in either class."""
    lengths = sum((grams >> (LETTER * np.uint64(n)) > 0).astype(int) for n in range(ORDER))
    preceded, known = {}, np.zeros(0, np.uint64)
    for length in range(ORDER, 1, -1):  # known: all strings of this length
        known = np.unique(np.concatenate((known, grams[lengths == length])))
        preceded[length - 1] = np.unique(last_letters(known, length - 1), return_counts=True)
        known = preceded[length - 1][0]
    found = np.zeros(len(grams))
    lower, p = np.zeros(1, np.uint64), np.array([1 / max(1, len(known))])
    for length in range(1, ORDER):
        endings, n = preceded[length]
        _, context, kinds = np.unique(endings >> LETTER, return_inverse=True, return_counts=True)
        total = np.bincount(context, n)[context]
        p = np.maximum(n - DISCOUNT, 0) / total + DISCOUNT * kinds[context] / total * p[np.searchsorted(lower, last_letters(endings, length - 1))]
        lower, whole = endings, lengths == length + 1
        found[whole] = p[np.searchsorted(lower, last_letters(grams[whole], length))]
    return found


@dataclass
class Table:
    """Log ratios of toxic to ordinary probability, by sorted keys."""

    keys: np.ndarray
    ratios: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """NaN where a key is not in the table."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ratios[at], np.nan)


@dataclass
class Comparison:
    """The ratios of each letter gram seen in training, and of a letter not seen after a known context."""

    seen: Table
    unseen: Table

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> Comparison:
        """counts: how often each of the sorted grams stands in ordinary and in toxic texts (two rows)."""
        contexts, context = np.unique(grams >> LETTER, return_inverse=True)
        p, likely, left = shared_probabilities(grams), [], []
        for n in counts:
            total, kinds = np.bincount(context, n), np.bincount(context, n > 0)
            left.append(np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0))  # what the discount leaves to the shared counts
            likely.append(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[context] + left[-1][context] * p)
        ratio = lambda pair: np.log(pair[1] / pair[0]).astype(np.float32)
        return cls(Table(grams, ratio(likely)), Table(contexts, ratio(left)))

    def words(self, words: list[str]) -> np.ndarray:
        grams, word = letter_grams(words)
        ratios = self.seen.look_up(grams)
        new = np.isnan(ratios)
        ratios[new] = np.nan_to_num(self.unseen.look_up(grams[new] >> LETTER))
        return np.bincount(word, ratios, len(words))


def compare_texts(model: Comparison, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
    """How much likelier each text is as a toxic one: for each word of its highest PASSAGE
    words in a row; for each word of the whole text; and by the words that tell the classes
    apart (by over CLEAR) alone, for the square root of the number of words, as which the
    chance sum of other words grows. ``known`` keeps the scores of words met before."""
    compared = np.zeros((len(texts), INPUTS))
    for i, text in enumerate(texts):
        words = words_of(text)
        if not words:
            continue
        scores = list(map(known.get, words))
        if None in scores:
            new = list({word for word, score in zip(words, scores, strict=True) if score is None})
            found = dict(zip(new, model.words(new).tolist(), strict=True))
            scores = [found[word] if score is None else score for word, score in zip(words, scores, strict=True)]
            if len(known) < CACHED_WORDS:
                known |= found
        upto = np.concatenate(([0.0], np.cumsum(scores)))
        width = min(PASSAGE, len(words))
        clear = np.maximum(np.array(scores) - CLEAR, 0).sum() / np.sqrt(len(words))
        compared[i] = (upto[width:] - upto[:-width]).max() / PASSAGE, upto[-1] / len(words), clear
    return compared


@dataclass
class Curve:
    """Logistic regression on the comparisons, each class weighing the same."""

    middle: np.ndarray
    spread: np.ndarray
    beta: np.ndarray

    @classmethod
    def fit(cls, compared: np.ndarray, toxic: np.ndarray) -> Curve:
        weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
        curve = cls(compared.mean(axis=0), np.maximum(compared.std(axis=0), 1e-9), np.zeros(1 + INPUTS))
        x, rein = curve.inputs(compared), np.array([1e-6] + [1e-3] * INPUTS)
        for _ in range(50):
            p = curve(compared)
            slope = x.T @ (weight * (p - toxic)) + rein * curve.beta
            curve.beta = curve.beta - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(rein), slope)
        return curve

    def inputs(self, compared: np.ndarray) -> np.ndarray:
        return np.column_stack((np.ones(len(compared)), (compared - self.middle) / self.spread))

    def __call__(self, compared: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(compared) @ self.beta, -50, 50)))


@dataclass
class ToxicityModel:
    comparison: Comparison
    curve: Curve

    def score(self) -> Column:
        """A function of a text column: 0 to 1, higher where toxic is likelier."""
        comparison, curve = self.comparison, self.curve

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, float] = {}
            for texts in batches:
                yield pd.Series(curve(compare_texts(comparison, list(texts), known)), dtype="float64")

        return score.asNondeterministic()  # a filter on the score must not score the texts again


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each letter gram stands in texts of each class, a word counting once for each text."""
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            words = Counter()
            for text in texts:
                words.update(set(words_of(text)))
            grams, word = letter_grams(list(words))
            own, at = np.unique(grams, return_inverse=True)
            n = np.bincount(at, np.array(list(words.values()), float)[word], len(own)).astype(np.int64)
            yield pd.DataFrame({"gram": own.view(np.int64), "toxic": toxic, "n": n})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel | None:
    """Fit on documents (doc_id, text) and labels (doc_id, toxic); None without texts of both classes.

    Four in five sampled texts give the counts, the others the curve.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, min(1.0, max_labelled / sizes[1])).otherwise(min(1.0, max_labelled / sizes[0]))
    sample = labels.withColumn("part", draw / share).filter("part < 1")
    sample = staged(sample, "toxicity_labels")  # about 2 * max_labelled ids, few enough to send to every task
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity_sample")

    rows = texts.filter("part < 0.8").select("text", "toxic").mapInPandas(_count_grams, "gram long, toxic int, n long")
    by_class = [F.sum(F.when(F.col("toxic") == side, F.col("n")).otherwise(0)).alias(f"n{side}") for side in (0, 1)]
    counts = rows.groupBy("gram").agg(*by_class).toArrow()  # bounded like the sample
    grams = counts["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    comparison = Comparison.fit(grams[order], np.stack([counts[f"n{side}"].to_numpy()[order] for side in (0, 1)]))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            yield pd.DataFrame({"compared": list(compare_texts(comparison, list(batch["text"]), known)), "toxic": batch["toxic"]})

    compared = texts.select("text", "toxic", "part").mapInPandas(compare, "compared array<double>, toxic int")
    held = texts.filter("part >= 0.8").select("text", "toxic").mapInPandas(compare, compared.schema).toPandas()
    if held["toxic"].nunique() < 2:  # so few texts that all must serve twice
        held = compared.toPandas()
    if held["toxic"].nunique() < 2:
        return None
    return ToxicityModel(comparison, Curve.fit(np.stack(held["compared"]), held["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, name: str) -> DataFrame:
    """``docs`` with the score of its ``text`` in the new column ``name``."""
    return docs.withColumn(name, model.score()(docs["text"]) if model else F.lit(0.0))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    name = free_name(docs, "toxicity")
    return score_toxicity(docs, fit_toxicity(docs, labels), name).filter(F.col(name) < threshold).select(docs.columns)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with models that learn from two of three folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(fold(F.col("doc_id"), 3) != 1)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), "score")
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
