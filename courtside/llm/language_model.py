"""Log-likelihood of whole documents under a gated recurrent language model.

The vocabulary of a corpus grows with it, so the output is factored by class:
the network predicts the class of the next token, and counts over all training
documents give the word within its class. The most frequent tokens have classes
of their own; the others share a class by how they begin. Words that training
never saw share what Good and Turing leave for them, spread over the number of
such words that Chao's estimate expects, so an unknown word is as unlikely as a
rare one and the probabilities of a class add up to one.

The network has gated recurrent units and is trained in numpy by truncated
backpropagation. Every task trains on its own part of the corpus, from common
weights, and the results are averaged by number of tokens, first over a small
part of the documents and then over the others, so that the network has read
each training document once. When a text is scored, the state is carried from
window to window to its end.

Only counts of words are shuffled. The BROADCAST_WORDS most frequent ones at most
are sent to all tasks, the others are joined.

``base_score`` is the text's score by add-one word counts. NULL and empty texts
are a single end token. Repeated rows are scored alike. With no training
documents every count is zero.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import fold, read_table, staged

END = b""  # no word is empty
SINGLE = 32
SHARED = 64
CLASSES = SINGLE + SHARED
BROADCAST_WORDS = 200_000
COUNTED_TOGETHER = 500_000

UNITS = 16
STREAMS = 256
WINDOW = 16
STEP = 0.01
FIRST_SHARE = 0.05


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shared_class(word: Column) -> Column:
    return (F.lit(SINGLE) + F.crc32(F.substring(word, 1, 2)) % SHARED).cast("int")


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(words_of(text))
            if len(counts) > COUNTED_TOGETHER:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        counts[END] += len(batch)
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


class Network:
    """Gated recurrent units that predict the class of the next token."""

    SHAPES = {"inputs": (CLASSES, 3 * UNITS), "state": (UNITS, 3 * UNITS), "out": (UNITS, CLASSES), "bias": (CLASSES,)}

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {name: w.astype(np.float32) for name, w in weights.items()}

    @classmethod
    def start(cls, class_sizes: np.ndarray) -> Network:
        """Small random weights; the bias makes the first guess the classes' own shares."""
        random = np.random.default_rng(7)
        weights = {name: random.normal(0, 0.1, shape) for name, shape in cls.SHAPES.items()}
        weights["bias"] = np.log((class_sizes + 0.5) / (class_sizes + 0.5).sum())
        return cls(weights)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[name].ravel() for name in self.SHAPES]).astype(float)

    @classmethod
    def from_flat(cls, flat: np.ndarray) -> Network:
        ends = np.cumsum([math.prod(shape) for shape in cls.SHAPES.values()])
        parts = np.split(flat, ends[:-1])
        return cls({name: part.reshape(shape) for (name, shape), part in zip(cls.SHAPES.items(), parts, strict=True)})

    def forward(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each token (steps, streams, units), and what training needs of each step."""
        w, n = self.weights, UNITS
        fed, kept, states = w["inputs"][tokens], [], np.empty((*tokens.shape, n), np.float32)
        for t, token in enumerate(tokens):
            before = state * (token != 0)[:, None]  # a text starts after an end token
            own, past = fed[t], before @ w["state"]
            gates = 1 / (1 + np.exp(-(own[:, : 2 * n] + past[:, : 2 * n])))
            reset, keep = gates[:, :n], gates[:, n:]
            new = np.tanh(own[:, 2 * n :] + reset * past[:, 2 * n :])
            state = states[t] = new + keep * (before - new)
            kept.append((before, past[:, 2 * n :], gates, new))
        return states, kept

    def odds(self, states: np.ndarray) -> np.ndarray:
        """Each class's share of the next token, not yet divided by the sum. States
        lie between -1 and 1, so these can't overflow."""
        scores = states.reshape(-1, UNITS) @ self.weights["out"]
        scores += self.weights["bias"]
        return np.exp(scores, out=scores)

    def gradients(self, tokens: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Mean gradients over a window, and the state at its end."""
        w, n, size = self.weights, UNITS, targets.size
        states, kept = self.forward(tokens, state)
        error = self.odds(states)
        error /= size * error.sum(axis=1, keepdims=True)
        error[np.arange(size), targets.ravel()] -= np.float32(1 / size)
        out = {"out": states.reshape(-1, n).T @ error, "bias": error.sum(axis=0), "state": np.zeros_like(w["state"])}
        to_state = (error @ w["out"].T).reshape(states.shape)
        to_inputs, later = np.empty((*tokens.shape, 3 * n), np.float32), 0
        for t in range(len(tokens) - 1, -1, -1):
            before, past, gates, new = kept[t]
            reset, keep = gates[:, :n], gates[:, n:]
            back = to_state[t] + later
            to_new = back * (1 - keep) * (1 - new * new)
            own = to_inputs[t]
            own[:, :n] = to_new * past
            own[:, n : 2 * n] = back * (before - new)
            own[:, : 2 * n] *= gates * (1 - gates)
            own[:, 2 * n :] = to_new
            to_past = own.copy()
            to_past[:, 2 * n :] *= reset
            out["state"] += before.T @ to_past
            later = (to_past @ w["state"].T + back * keep) * (tokens[t] != 0)[:, None]
        one_hot = np.zeros((size, CLASSES), np.float32)
        one_hot[np.arange(size), tokens.ravel()] = 1
        out["inputs"] = one_hot.T @ to_inputs.reshape(size, -1)
        return out, states[-1]

    def train(self, batches: Iterator[np.ndarray]) -> int:
        """One pass over texts given as classes, by Adam; returns the number of tokens."""
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        updates = seen = 0
        for classes in batches:
            streams = max(1, min(STREAMS, len(classes) // (4 * WINDOW)))
            steps = len(classes) // streams
            targets = classes[: steps * streams].reshape(streams, steps).T
            tokens = np.vstack((np.zeros((1, streams), classes.dtype), targets[:-1]))
            state = np.zeros((streams, UNITS), np.float32)
            for start in range(0, steps, WINDOW):
                found, state = self.gradients(tokens[start : start + WINDOW], targets[start : start + WINDOW], state)
                updates += 1
                for name, g in found.items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.01 * (g * g - square[name])
                    size = STEP / math.sqrt(1 + updates / 200)
                    self.weights[name] -= size * (mean[name] / (1 - 0.9**updates)) / (np.sqrt(square[name] / (1 - 0.99**updates)) + 1e-6)
            seen += len(classes)
        return seen

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text's classes."""
        total, longest = sum(map(len, texts)), max(map(len, texts))
        streams = [(0, i, []) for i in range(max(1, min(STREAMS, total // longest)))]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):  # the longest first, to the shortest stream
            size, stream, own = streams[0]
            own.append(i)
            heapq.heapreplace(streams, (size + len(texts[i]), stream, own))
        steps = max(size for size, _, _ in streams)
        targets = np.zeros((len(streams), steps), np.uint8)
        for row, (size, _, own) in enumerate(streams):
            targets[row, :size] = np.concatenate([texts[i] for i in own]) if own else []
        targets = np.ascontiguousarray(targets.T)
        tokens = np.vstack((np.zeros((1, len(streams)), np.uint8), targets[:-1]))
        state, found = np.zeros((len(streams), UNITS), np.float32), np.empty(targets.shape)
        for start in range(0, steps, WINDOW):
            states, _ = self.forward(tokens[start : start + WINDOW], state)
            state, window = states[-1], targets[start : start + WINDOW]
            odds = self.odds(states)
            chosen = np.log(odds[np.arange(window.size), window.ravel()]) - np.log(odds.sum(axis=1))
            found[start : start + WINDOW] = chosen.reshape(window.shape)
        scores = np.empty(len(texts))
        for row, (_, _, own) in enumerate(streams):
            if own:
                scores[own] = np.add.reduceat(found[:, row], np.cumsum([0] + [len(texts[i]) for i in own[:-1]]))
                last = own[-1]  # without the padding behind it
                end = sum(len(texts[i]) for i in own)
                scores[last] = found[end - len(texts[last]) : end, row].sum()
        return scores / math.log(10)


def train_network(encoded: DataFrame, network: Network) -> Network:
    """Train on the column ``classes`` of all rows, each task on its own, and average the weights."""
    flat = network.flat()

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Network.from_flat(flat)
        seen = own.train(np.frombuffer(b"".join(batch["classes"]), np.uint8) for batch in batches if len(batch))
        if seen:
            yield pd.DataFrame({"at": np.arange(len(flat)), "total": own.flat() * seen, "seen": seen})

    trained = encoded.select("classes").mapInPandas(train, "at int, total double, seen long")
    mean = trained.groupBy("at").agg((F.sum("total") / F.sum("seen")).alias("weight")).toPandas()
    return Network.from_flat(mean.sort_values("at")["weight"].to_numpy()) if len(mean) else network


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents (doc_id, text), learned from those not held out."""
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counted = docs.filter("not held_out").select("text").mapInPandas(_count, "word binary, n long")
    counts = staged(counted.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0"), "word_counts")

    # The lowest count whose words are few enough to send to every task.
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    total, distinct = int((by_count["n"] * by_count["words"]).sum()), int(by_count["words"].sum())
    sent = by_count[by_count["words"].cumsum() <= BROADCAST_WORDS]["n"]
    least = int(sent.min()) if len(sent) else total + 1
    frequent = counts.filter(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    single = [END, *[word for word in frequent["word"] if word != END][: SINGLE - 1]]

    # By shared class: tokens, words seen once and words seen twice.
    shared = counts.filter(~F.col("word").isin(*[F.lit(word) for word in single]))
    sums = shared.groupBy(shared_class(F.col("word")).alias("class")).agg(
        F.sum("n").alias("tokens"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    ).toPandas().set_index("class").reindex(range(SINGLE, CLASSES), fill_value=0)
    unseen_share = (sums["once"] + 1) / (sums["tokens"] + 2)
    unseen_words = np.maximum(1, sums["once"] ** 2 / (2 * np.maximum(sums["twice"], 1)))
    unseen = np.log10(unseen_share / unseen_words).to_numpy()
    seen = np.log10((1 - unseen_share) / np.maximum(sums["tokens"], 1)).to_numpy()

    size = dict(zip(frequent["word"], frequent["n"], strict=True))
    class_of = {word: i for i, word in enumerate(single)}
    beginning = lambda word: SINGLE + zlib.crc32(word[:2]) % SHARED
    words = list(size.keys() | {END})
    known = {word: i for i, word in enumerate(words)}
    classes = np.array([class_of[word] if word in class_of else beginning(word) for word in words] + [0], np.uint8)
    base_total = math.log10(total + distinct + 1)
    base = np.array([math.log10(size.get(word, 0) + 1) - base_total for word in words] + [0.0])
    within = np.array([0.0 if word in class_of else seen[beginning(word) - SINGLE] + math.log10(size[word]) for word in words] + [0.0])
    end_known = int(size.get(END, 0) > 0)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                tokens = [*words_of(text), END]
                ids = np.array(list(map(known.get, tokens, repeat(len(words)))), np.int32)
                own, rare = classes[ids], np.flatnonzero(ids == len(words))
                others = [tokens[i] for i in rare]
                own[rare] = list(map(beginning, others))
                n_known = len(ids) - len(rare) - (1 - end_known)
                rows.append((len(ids), n_known, base[ids].sum(), within[ids].sum(), own.tobytes(), others))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "within", "classes", "others"])
            yield pd.concat((batch[["doc_id", "held_out"]].reset_index(drop=True), out), axis=1)

    encoded = docs.mapInPandas(encode, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, within double, classes binary, others array<binary>")
    encoded = staged(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded_documents")

    class_sizes = np.array([size.get(word, 0) for word in single] + [0] * (SINGLE - len(single)) + sums["tokens"].tolist(), float)
    network = Network.start(class_sizes)
    training = encoded.filter("not held_out")
    first = F.pmod(F.xxhash64(F.lit("first"), "doc_id"), F.lit(1000)) < int(1000 * FIRST_SHARE)
    for part in (first, ~first):
        network = train_network(training.filter(part), network)

    # Words that were not sent to the tasks get their counts by a join.
    at = shared_class(F.col("word")) - SINGLE + 1
    value = lambda numbers: F.element_at(F.array(*[F.lit(float(x)) for x in numbers]), at)
    rare = encoded.select("row", F.explode("others").alias("word")).join(counts.filter(F.col("n") < least), "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0) - base_total).alias("rare_base"),
        F.sum(F.when(F.col("n").isNull(), value(unseen)).otherwise(value(seen) + F.log10(F.col("n").cast("double")))).alias("rare_within"),
    )

    @F.pandas_udf("double")
    def class_score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.score([np.frombuffer(text, np.uint8) for text in texts]))

    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "base", "within", class_score("classes").alias("by_class"))
    added = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", added("n_known", "rare_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        added("base", "rare_base").alias("base_score"), (F.col("by_class") + added("within", "rare_within")).alias("score"),
    )


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model that learns from six of seven folds."""
    return score_documents(read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 7) == 2)
