"""Near-duplicate documents by DartMinHash signatures and banded joins.

A text is a weighted set: its runs of five words, each weighing as often as it
occurs. Hashed darts fall on every unit of weight at increasing ranks; each dart
names one coordinate of the signature, and a coordinate keeps its earliest dart.
Only ranks below a limit, chosen so that every coordinate gets a dart, are looked
at, which takes about as many steps as the text has words. Two signatures
agree in a coordinate with the probability of the texts' weighted Jaccard
similarity.

Texts that agree in all rows of a band meet in a bucket. Of equal texts only the
one of lowest id goes there. Each member is first compared with the bucket's
lowest and highest id, which joins most classes at little cost. Then all members
that are still in different classes are held against each other, in blocks: from
the sizes and parity bits of two texts follows how alike they can be at most, and
who may reach the threshold is compared. Where a text has many such partners, it
takes the lowest ids first and more in each further round, until none is left out.

The comparison takes the texts' sketches of the smallest run hashes, which are exact
for up to SKETCH runs and an estimate beyond. Where an estimate lies within
MARGIN of the threshold, all runs of both texts are compared instead. Similar pairs
are links; documents that links connect form a class, named by its lowest id.

A pair at the threshold of 0.8 shares no bucket in about 1 of 5,000 cases, less
often when more alike. Case and white space don't count. Texts of under five
words are one run. NULL and empty texts resemble nothing and stand alone. Rows
that share a doc_id are one document. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from courtside.llm.tables import read_table, staged, staged_texts

RUN = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
COORDINATES = BANDS * ROWS
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
SKETCH = 400
MARGIN = 0.1  # five standard deviations of an estimate at the threshold
SIEVE = 1 << 18
PARITY_BITS = 2048
BLOCK = 256
PACK = 2000
PARTNERS = 8
TOGETHER = 300_000
FREQUENT = 1000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weight_units(text: str | None) -> np.ndarray:
    """A hash for each unit of weight: the runs of a text, and the second, third
    and later occurrence of a run as units of their own."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    width = min(RUN, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = runs * GOLDEN + codes[i : i + len(runs)]
    runs = np.sort(scramble(runs))
    new = np.concatenate(([True], runs[1:] != runs[:-1]))
    if new.all():
        return runs
    at = np.arange(len(runs))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(nth > 0, scramble(runs + nth.astype(np.uint64) * GOLDEN), runs)


def signatures(units: list[np.ndarray]) -> np.ndarray:
    """The earliest dart of each coordinate, for each (non-empty) text."""
    earliest = np.full(len(units) * COORDINATES, np.inf)
    dart = np.zeros(len(units) * COORDINATES, np.uint64)
    limits = np.array([DARTS / len(own) for own in units])
    open_texts = np.arange(len(units))
    while len(open_texts):
        unit = np.concatenate([units[i] for i in open_texts])
        text = np.repeat(open_texts, [len(units[i]) for i in open_texts])
        rank, drawn, found = np.zeros(len(unit)), unit, []
        while len(unit):
            drawn = scramble(drawn + GOLDEN)
            rank = rank - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / 2.0**53)
            near = rank <= limits[text]
            unit, text, rank, drawn = unit[near], text[near], rank[near], drawn[near]
            place = text * COORDINATES + (scramble(drawn) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(earliest, place, rank)
            found.append((place, rank, drawn))
        for place, rank, drawn in found:
            first = rank == earliest[place]
            dart[place[first]] = drawn[first]
        open_texts = np.flatnonzero(np.isinf(earliest.reshape(-1, COORDINATES)).any(axis=1))
        limits[open_texts] *= 2
    return dart.reshape(-1, COORDINATES)


def band_keys(darts: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(darts), 1))
    for row in range(ROWS):
        keys = scramble(keys * GOLDEN + darts[:, row::ROWS])
    return keys.view(np.int64)


def parity_bits(units: np.ndarray) -> bytes:
    """For each of PARITY_BITS slots, whether an odd number of units falls in it.

    Two texts differ in at least as many units as their parity bits do.
    """
    slots = (units % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=PARITY_BITS).astype(np.uint8) & 1).tobytes()


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and weight units of the texts that have words, about TOGETHER units at a time."""
    for batch in batches:
        ids, units, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            own = weight_units(text)
            if len(own):
                ids.append(doc_id)
                units.append(own)
                size += len(own)
            if size > TOGETHER:
                yield ids, units
                ids, units, size = [], [], 0
        if ids:
            yield ids, units


def _mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ids, units in _units(batches):
        sketches = [np.sort((own >> np.uint64(32)).astype("<u4"))[:SKETCH].tobytes() for own in units]
        yield pd.DataFrame({
            "doc_id": ids,
            "same": [hashlib.blake2b(np.sort(own).tobytes(), digest_size=16).digest() for own in units],
            "bands": list(band_keys(signatures(units))),
            "sketch": sketches,
            "size": list(map(len, units)),
            "parity": list(map(parity_bits, units)),
        })


def _all_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ids, units in _units(batches):
        yield pd.DataFrame({"doc_id": ids, "units": [own.view(np.int64) for own in units]})


def sketch_similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity from the smallest hashes of the union of both sets."""
    if a == b:
        return 1.0
    both = np.sort(np.concatenate((np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"))))
    shared = both[1:] == both[:-1]
    union = len(both) - shared.sum()
    full = min((len(s) // 4 for s in (a, b) if len(s) == 4 * SKETCH), default=union)
    if union > full:  # beyond the smallest hashes of a full sketch nothing is known
        new = np.concatenate(([True], ~shared))
        end = np.searchsorted(np.cumsum(new), full, side="right")
        return float(shared[: end - 1].sum() / full)
    return float(shared.sum() / union)


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([sketch_similarity(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def connected(links: DataFrame) -> DataFrame:
    """``class_id``, the lowest id that links lead to, for each linked id.

    links: (a, b). Every round takes the lowest name among a node's neighbours and
    then that name's own name, so paths shorten quickly.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "duplicate_links")
    names = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("name"))
    while True:
        names = staged(names, "duplicate_names")
        heard = both.join(names.select(F.col("a").alias("b"), "name"), "b").groupBy("a").agg(F.min("name").alias("heard"))
        lower = names.join(heard, "a").select("a", F.col("name").alias("old"), F.least("name", "heard").alias("via"))
        further = names.select(F.col("a").alias("via"), F.col("name").alias("further"))
        after = staged(lower.join(further, "via").select("a", "old", F.least("via", "further").alias("name")), "duplicate_names")
        names = after.select("a", "name")
        if after.filter("name < old").isEmpty():
            return names.select(F.col("a").alias("doc_id"), F.col("name").alias("class_id"))


def paired(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id may be in ``pairs``: a sieve of at most SIEVE
    numbers goes to every task, so that a join shuffles few of the others."""
    slot = lambda doc_id: F.pmod(F.xxhash64(doc_id), F.lit(SIEVE))
    sieve = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot(F.col("id")).alias("_slot")).distinct()
    return rows.join(F.broadcast(sieve), slot(rows["doc_id"]) == sieve["_slot"], "left_semi")


def with_both(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """``pairs`` with ``value`` of either document as ``value_a`` and ``value_b``."""
    side = lambda name: rows.select(F.col("doc_id").alias(name), F.col(value).alias(f"{value}_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def similar_pairs(texts: DataFrame, marks: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) that are similar."""
    compared = with_both(pairs, paired(marks.select("doc_id", "sketch"), pairs), "sketch").select(
        "a", "b",
        _similarity("sketch_a", "sketch_b").alias("similarity"),
        (F.greatest(F.octet_length("sketch_a"), F.octet_length("sketch_b")) == 4 * SKETCH).alias("estimated"),
    )
    compared = staged(compared, "duplicate_similarities")
    unclear = F.col("estimated") & (F.abs(F.col("similarity") - similarity) < MARGIN)
    close = compared.filter(unclear).select("a", "b")
    units = staged_texts(paired(texts, close).mapInPandas(_all_units, "doc_id long, units array<long>"), "duplicate_units")
    shared = F.size(F.array_intersect("units_a", "units_b"))
    alike = shared / (F.size("units_a") + F.size("units_b") - shared) >= similarity
    return compared.filter(~unclear & (F.col("similarity") >= similarity)).select("a", "b").union(with_both(close, units, "units").filter(alike).select("a", "b"))


def _candidates(similarity: float, partners: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Pairs of different classes, within each two blocks of a bucket, that may be similar:
    for each text at most ``partners`` of lowest id, and whether it has ``more``."""

    def candidates(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.sort_values(["band", "first", "second", "doc_id"])
        doc_id, class_id, size, block = (pack[name].to_numpy() for name in ("doc_id", "class_id", "size", "block"))
        parity = np.frombuffer(b"".join(pack["parity"]), np.uint64).reshape(len(pack), -1)
        keys = pack[["band", "first", "second"]].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True])))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            one = two = np.arange(start, end)
            if keys[start, 1] != keys[start, 2]:
                one, two = one[block[one] == keys[start, 1]], two[block[two] == keys[start, 2]]
            x, y = np.nonzero(class_id[one][:, None] != class_id[two])
            x, y = one[x], two[y]
            if one is two:
                x, y = x[y < x], y[y < x]
            most = (size[x] + size[y]) * (1 - similarity) / (1 + similarity) + 1e-6  # units that similar texts differ in
            near = np.abs(size[x] - size[y]) <= most
            x, y, most = x[near], y[near], most[near]
            near = np.bitwise_count(parity[x] ^ parity[y]).sum(axis=1) <= most
            x, y = x[near], y[near]
            nth = np.arange(len(x)) - np.searchsorted(x, x)
            taken = nth < partners
            found.append((doc_id[x[taken]], doc_id[y[taken]], (np.bincount(x, minlength=end) > partners)[x[taken]]))
        a, b, more = map(np.concatenate, zip(*found, strict=True))
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "more": more})

    return candidates


def open_pairs(marks: DataFrame, members: DataFrame, classes: DataFrame, similarity: float, partners: int) -> DataFrame:
    """(a, b, more) of texts that share a bucket and may be similar, but are in different classes."""
    named = members.join(classes, "doc_id", "left").select("band", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    named = staged(named, "duplicate_members")
    buckets = named.groupBy("band").agg(F.min("class_id").alias("lowest"), F.max("class_id").alias("highest"), F.count(F.lit(1)).alias("n"))
    buckets = staged(buckets.filter("lowest < highest").select("band", F.ceil(F.col("n") / BLOCK).alias("blocks"), "n"), "duplicate_buckets")
    packs = (buckets.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // PACK + 1

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    rows = named.join(buckets, "band").select("band", "doc_id", "class_id", "blocks", block.alias("block"))
    rows = rows.join(marks.select("doc_id", "size", "parity"), "doc_id")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    packed = rows.groupBy(F.pmod(F.xxhash64("band", "first", "second"), F.lit(packs)).alias("pack"))
    pairs = packed.applyInPandas(_candidates(similarity, partners), "a long, b long, more boolean")
    return pairs.filter("a != b").groupBy("a", "b").agg(F.max("more").alias("more"))


def copies_of_texts(marks: DataFrame) -> DataFrame:
    """(same, a, b) for each document b whose text document a of lower id has too.

    A text that makes up over 1 in FREQUENT of the repeated ones would gather in one
    task; there are fewer than FREQUENT of these, so they go to the documents instead.
    """
    originals = marks.groupBy("same").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    originals = staged(originals, "duplicate_originals")
    most = (originals.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    rows = marks.select("same", F.col("doc_id").alias("b"))
    frequent = F.broadcast(originals.filter(F.col("n") > most).select("same", "a"))
    rare = rows.join(frequent, "same", "left_anti").join(originals.filter(F.col("n") <= most).select("same", "a"), "same")
    return rows.join(frequent, "same").unionByName(rare).filter("a != b").select("same", "a", "b")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) of the documents that have near duplicates."""
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, same binary, bands array<long>, sketch binary, size long, parity binary"
    marks = staged_texts(texts.mapInPandas(_mark, schema), "duplicate_marks")
    copies = staged(copies_of_texts(marks), "duplicate_copies")
    again = copies.select("same", F.col("b").alias("doc_id"))

    members = marks.select("same", "doc_id", "bands").join(again, ["same", "doc_id"], "left_anti").select("doc_id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")).filter("lowest < highest")
    members = staged(members.join(buckets, "band"), "duplicate_members")
    met = members.select(F.col("doc_id").alias("a"), F.explode(F.array("lowest", "highest")).alias("b"))
    pairs = met.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = copies.select("a", "b").union(similar_pairs(texts, marks, staged(pairs, "duplicate_pairs"), similarity))

    partners = PARTNERS
    while True:
        classes = connected(links)
        pairs = staged(open_pairs(marks, members.select("band", "doc_id"), classes, similarity, partners), "duplicate_pairs")
        found = staged(similar_pairs(texts, marks, pairs.select("a", "b"), similarity), "duplicate_found")
        links = classes.select(F.col("class_id").alias("a"), F.col("doc_id").alias("b")).union(found)
        if pairs.filter("more").isEmpty():
            return classes if found.isEmpty() else connected(links)
        partners *= 8


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without those that duplicate a document of lower id."""
    repeated = staged(duplicate_classes(docs, similarity).filter("doc_id != class_id").select("doc_id"), "duplicate_ids")
    return docs.join(repeated, docs["doc_id"] == repeated["doc_id"], "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and whether it stands for its class."""
    docs = read_table(spark, tables_dir, "documents")
    classes = duplicate_classes(docs)
    class_id = F.coalesce("class_id", "doc_id")
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))
