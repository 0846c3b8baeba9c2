"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. Where the target exceeds the
source, all its documents are taken in complete epochs first. The rest is
drawn by exponential keys (Efraimidis and Spirakis): a document's key is
-ln(u) / quality, u being a hash of its id, and documents are taken in the
order of their keys until their summed sizes reach the budget. So documents of
higher quality are likelier to be taken, and reruns agree.

No source is sorted as a whole: sizes are summed in bins of the keys, and only
the bin in which the budget ends is sorted. What comes out is a plan of one row
for each source, which tells for any row how often the mix takes it, so texts
are never shuffled.

Rules for odd input: a NULL source is a source of its own, after all others.
NULL or negative sizes count as 0, missing or non-positive qualities as
MIN_QUALITY. Documents of size 0 are taken like any other. An empty table gives
an empty mix. Rows with the same id share a key and are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import free_name, read_table, staged, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
MIN_QUALITY = 0.1
BINS = 1024


def sampling_key(doc_id: Column, quality: Column) -> Column:
    draw = (F.pmod(F.xxhash64(F.lit("mix"), doc_id), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    return -F.log(draw) / F.greatest(F.coalesce(quality, F.lit(MIN_QUALITY)), F.lit(MIN_QUALITY))


def key_bin(key: Column) -> Column:
    """BINS ranges of keys between each power of two and the next: whatever the
    qualities are, no bin holds over 1 in 2,500 of a source's documents by chance."""
    return F.floor(BINS * F.log2(key)).cast("long")


def text_quality(text: Column, size: Column) -> Column:
    """Between MIN_QUALITY and 1: falls with the number of symbols for each word."""
    return F.greatest(F.lit(MIN_QUALITY), 1 - F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)) / F.greatest(size, F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``target`` for each row (source, source_size).

    Sources in the order of their code points weigh ``weights`` in turn and
    share out ``share`` times all sizes. No target exceeds MOST_EPOCHS times its
    source; what a source can't take goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(MOST_EPOCHS)
    rows = sizes.withColumn("weight", turn).withColumn("fills_at", most / F.col("weight"))
    # At a level of words for each unit of weight, sources that fill below it are full.
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    left = share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everywhere)["level"]
    return rows.withColumn("target", F.least(most, F.coalesce(level * F.col("weight"), most))).drop("weight", "fills_at", "level")


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row for each source: source_size, target, complete epochs, and the
    bin and key up to which documents are taken once more.

    ``docs`` has doc_id, source, size and quality.
    """
    rows = docs.select("source", "size", sampling_key(F.col("doc_id"), F.col("quality")).alias("key")).withColumn("bin", key_bin(F.col("key")))
    bins = staged(rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "mixing_bins")
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(sizes, weights, share).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    ).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = staged(targets, "mixing_targets")

    upto = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
    filled = bins.withColumn("before", upto - F.col("bin_size"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    last = (
        filled.join(F.broadcast(targets).alias("t"), same(filled, targets))
        .filter(F.col("before") < F.col("budget"))
        .groupBy(filled["source"])
        .agg(F.max(F.struct("bin", "before", "budget")).alias("last"))
        .select("source", "last.*")
    )
    last = staged(last.withColumnRenamed("source", "last_source"), "mixing_last_bins")
    edge = rows.join(F.broadcast(last), rows["source"].eqNullSafe(last["last_source"]) & (rows["bin"] == last["bin"])).select("source", "size", "key", "before", "budget")
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    cut = (
        edge.withColumn("taken", reached - F.col("size") / 2 <= F.col("budget"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("taken"), F.col("key"))).alias("last_key"))
        .withColumnRenamed("source", "cut_source")
    )
    return (
        targets.join(last.select("last_source", F.col("bin").alias("last_bin")), F.col("source").eqNullSafe(F.col("last_source")), "left")
        .join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select("source", "source_size", "target", "epochs", "last_bin", "last_key")
    )


def mix(docs: DataFrame, plan: DataFrame, doc_id: Column, quality: Column) -> DataFrame:
    """``docs`` with a struct ``mix``: source_size, target and ``copies``, how
    often the mix takes the row. The plan has one row for each source and is
    sent to all tasks while Spark measures it as small enough."""
    name = free_name(docs, "mix")
    plan = plan.select(F.col("source").alias("of"), F.struct("source_size", "target", "epochs", "last_bin", "last_key").alias("plan"))
    key, own = sampling_key(doc_id, quality), plan["plan"]
    once_more = (key_bin(key) < own["last_bin"]) | ((key_bin(key) == own["last_bin"]) & (key <= own["last_key"]))
    copies = (own["epochs"] + F.when(once_more, 1).otherwise(0)).cast("int")
    mixed = F.struct(own["source_size"].alias("source_size"), own["target"].alias("target"), copies.alias("copies"))
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["of"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], mixed.alias(name))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and quality of each document, written once."""
    rows = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    return staged(rows.select("doc_id", "source", "size", text_quality(F.col("text"), F.col("size")).alias("quality")), "mixing_sizes")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    plan = staged(mixing_plan(measured(docs)), "mixing_plan")
    rows = mix(docs, plan, docs["doc_id"], text_quality(docs["text"], word_count(docs["text"])))
    copies = F.array_repeat(F.lit(True), F.col(rows.columns[-1])["copies"])
    return rows.select(*docs.columns, F.explode(copies).alias(rows.columns[-1])).select(docs.columns)


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = measured(read_table(spark, tables_dir, "documents"))
    rows = mix(sizes, staged(mixing_plan(sizes), "mixing_plan"), F.col("doc_id"), F.col("quality"))
    return rows.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
