"""Shards of nearly equal bytes, cut at sampled splitters.

Rows are ordered by a hash of their text, which shuffles a corpus while equal
texts stay side by side. A sample, in which a row's chance follows its size,
gives the quantiles at which the order is cut into ranges. Ranges are subdivided
into cells by text, so that a cell holds a small part of a shard. A repeated text that
would overfill a cell gets a shard as its home before all others, the largest first;
only one larger than a whole shard is divided by document. The cells' true sizes are
then summed, and neighbouring cells fill what is free in one shard after another. Equal
texts thus share a shard unless they outgrow it.

Only sums for each cell go through windows over all of them, and a row's place in its
shard is its rank in the cell plus what lies before the cell, so no task sorts
a shard. Input columns are kept, and only those passed in are shuffled.

NULL texts have size 1 and the checksum of an empty text. Repeated rows get a
place each. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import free_name, read_table, staged

SHARDS = 16
RANGES = 64
SAMPLE = 20_000
CELLS_PER_SHARD = 64
ROWS_PER_CELL = 2_000_000


def _below(splitters: list[int], key: Column, low: int = 0) -> Column:
    """How many splitters are at or below the key, by binary search."""
    if not splitters:
        return F.lit(low)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _below(splitters[:middle], key, low)).otherwise(
        _below(splitters[middle + 1 :], key, low + middle + 1)
    )


def weighted_splitters(rows: DataFrame, key: str, size: str, total: int, ranges: int = RANGES, sample: int = SAMPLE) -> list[int]:
    """Quantiles of the key in a sample of about ``sample`` rows drawn by size."""
    draw = F.pmod(F.xxhash64(F.lit("splitters"), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.filter(draw < F.col(size) * (sample / max(total, 1)))
    quantiles = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx(key, quantiles, F.lit(10_000))).first()[0]
    return sorted(set(found or []))


def repeated_texts(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Texts that would overfill a cell: text_key, in how many ``pieces`` they are ranked,
    and the shard that is their ``home``, which is NULL for those larger than a shard.

    The homes are dealt largest text first, each to the shard with the fewest bytes so far.
    As each text has more than its part of all bytes or rows, there are few.
    """
    most = max(1, total // (shards * CELLS_PER_SHARD))
    texts = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    texts = texts.filter((F.col("bytes") > most) | (F.col("n") > ROWS_PER_CELL))
    pieces = F.greatest(F.ceil(F.col("bytes") / most), F.ceil(F.col("n") / ROWS_PER_CELL)).cast("int")
    texts = staged(texts.select("text_key", "bytes", pieces.alias("pieces")), "repeated_texts")

    whole = texts.filter((F.col("bytes") > most) & (F.col("bytes") <= total / shards))
    ordered = F.sort_array(F.collect_list(F.struct("bytes", "text_key")), asc=False)
    emptiest = lambda dealt: F.array_position(dealt["loads"], F.array_min(dealt["loads"])) - 1

    def deal(dealt: Column, text: Column) -> Column:
        loads = F.transform(dealt["loads"], lambda load, i: load + F.when(i == emptiest(dealt), text["bytes"]).otherwise(0))
        home = F.struct(text["text_key"].alias("text_key"), emptiest(dealt).cast("int").alias("home"), text["bytes"].alias("home_bytes"))
        return F.struct(loads.alias("loads"), F.concat(dealt["homes"], F.array(home)).alias("homes"))

    key_type = dict(rows.dtypes)["text_key"]
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast(f"array<struct<text_key:{key_type},home:int,home_bytes:bigint>>").alias("homes"),
    )
    homes = whole.agg(ordered.alias("texts")).select(F.inline(F.aggregate("texts", start, deal, lambda dealt: dealt["homes"])))
    return staged(texts.join(homes, "text_key", "left").select("text_key", "pieces", "home", "home_bytes"), "text_homes")


def shard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` (doc_id, size, text_key, ...) with ``shard`` and ``slot``."""
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    name = {n: free_name(rows, n) for n in ("range", "part", "share", "home", "rank", "first", "shard", "slot")}
    repeated = repeated_texts(rows, total, shards)
    parts = max(2 * shards * CELLS_PER_SHARD // RANGES, -(-count // (RANGES * ROWS_PER_CELL)))
    splitters = weighted_splitters(rows, "text_key", "size", total)
    share = F.coalesce(F.pmod(F.xxhash64(F.lit("share"), rows["doc_id"]), repeated["pieces"]) + 1, F.lit(0))
    celled = rows.join(F.broadcast(repeated), rows["text_key"] == repeated["text_key"], "left").select(
        *[rows[column] for column in rows.columns],
        _below(splitters, rows["text_key"]).cast("int").alias(name["range"]),
        F.pmod(F.xxhash64(F.lit("part"), rows["text_key"]), F.lit(parts)).cast("int").alias(name["part"]),
        share.cast("int").alias(name["share"]),
        F.coalesce(repeated["home"], F.lit(-1)).alias(name["home"]),
    )

    # What the texts with a home leave free in each shard is filled with the other cells in their order.
    taken = dict(repeated.filter("home is not null").groupBy("home").agg(F.sum("home_bytes")).collect())
    free = [max(0.0, total / shards - taken.get(i, 0)) for i in range(shards)]
    scale = (total - sum(taken.values())) / max(sum(free), 1.0)
    ends = [sum(free[: i + 1]) * scale for i in range(shards - 1)]

    cell = [name[n] for n in ("range", "part", "share", "home")]
    cells = celled.groupBy(*cell).agg(F.sum("size").alias("cell_bytes"), F.count(F.lit(1)).alias("cell_rows"))
    homeless = F.when(F.col(name["home"]) < 0, F.col("cell_bytes")).otherwise(0)
    middle = F.sum(homeless).over(Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, 0)) - homeless / 2
    own = F.when(F.col(name["home"]) < 0, _below(ends, F.col("middle"))).otherwise(F.col(name["home"]))
    cells = cells.withColumn("middle", middle).withColumn(name["shard"], own.cast("int"))
    before = F.sum("cell_rows").over(Window.partitionBy(name["shard"]).orderBy(*cell).rowsBetween(Window.unboundedPreceding, 0)) - F.col("cell_rows")
    cells = staged(cells.select(*cell, name["shard"], before.alias(name["first"])), "shard_cells")

    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("text_key", "doc_id")) - 1
    placed = celled.withColumn(name["rank"], rank).join(F.broadcast(cells), cell)
    slot = (F.col(name["first"]) + F.col(name["rank"])).cast("long")
    return placed.select(*rows.columns, name["shard"], slot.alias(name["slot"]))


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return shard(staged(rows, "shard_sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
