"""Documents that hold passages of a benchmark.

A document is compared with each benchmark item in windows of the item's own
size.  Only windows that share at least one run of five words with an item are
looked at; any other window has similarity zero to every item.  Each window
gets a SimHash fingerprint of its shingles.  Fingerprints are cut into four
blocks, so two within the radius differ in at most a quarter of its bits in at
least one block.  The items' index holds every block with all its neighbours at
that distance; looking up a window's blocks therefore misses none of them.  The
candidates are decided by the exact similarity of the weighted shingles, where
a shingle weighs as often as it occurs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import materialize, table_path
from keelson.llm.few_keys import with_near_keys, without_keys
from keelson.llm.words import let, shingles, with_shingles

RADIUS = 15
SIMILARITY = 0.8
_BLOCKS = 4
_BLOCK_BITS = 64 // _BLOCKS
_BLOCK_RADIUS = RADIUS // _BLOCKS


def _ones(shingles: Column, bit: Column) -> Column:
    return F.aggregate(
        shingles, F.lit(0), lambda done, h: done + F.call_function("getbit", h, bit)
    )


def simhash(shingles: Column) -> Column:
    """The 64 majority bits of an array of hashes, as a long."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda done, bit: done.bitwiseOR(
            F.when(2 * _ones(shingles, bit) > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
        ),
    )


def _block(fingerprint: Column, number: int) -> Column:
    return F.shiftrightunsigned(fingerprint, number * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint's blocks, each with its number."""
    return F.array(*[F.struct(F.lit(i).alias("block"), _block(fingerprint, i).alias("bits")) for i in range(_BLOCKS)])


def near_fingerprints(prints: DataFrame, items: DataFrame) -> DataFrame:
    """(size, print, item_print): all pairs of equal ``size`` that differ in at most ``RADIUS`` bits, once each.

    Both tables hold distinct (size, print).
    """
    changes = [n for n in range(1 << _BLOCK_BITS) if n.bit_count() <= _BLOCK_RADIUS]
    blocks = items.select("size", F.col("print").alias("item_print"), F.inline(_blocks(F.col("print"))))
    index = blocks.select("size", "item_print", "block", "bits", F.explode(F.lit(changes)).alias("change"))
    index = index.select("size", "item_print", "block", F.col("bits").bitwiseXOR(F.col("change")).alias("bits"))
    # Spark's size estimate leaves out the neighbours, so it must not decide to broadcast the index.
    met = prints.select("size", "print", F.inline(_blocks(F.col("print")))).join(index.hint("merge"), ["size", "block", "bits"])
    differing = F.col("print").bitwiseXOR(F.col("item_print"))
    # Pairs that meet in several blocks are taken from the first.
    first = F.coalesce(*[F.when(F.bit_count(_block(differing, i)) <= _BLOCK_RADIUS, i) for i in range(_BLOCKS)])
    return met.where((F.bit_count(differing) <= RADIUS) & (first == F.col("block"))).select("size", "print", "item_print")


def _times(shingles: Column, h: Column) -> Column:
    return F.size(F.filter(shingles, lambda x: x == h))


def weighted_similarity(one: Column, other: Column) -> Column:
    """Shared weight over all weight of two arrays of shingles."""
    shared = F.aggregate(
        F.array_intersect(one, other), F.lit(0), lambda done, h: done + F.least(_times(one, h), _times(other, h))
    )
    return shared / (F.size(one) + F.size(other) - shared)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document and benchmark item it holds: key, ``item_id`` and the best ``similarity``.

    Texts without words, null or empty, match nothing; a benchmark item of
    fewer than five words matches only a document of exactly those words.
    Equal items and repeated documents are each reported.  A null key is kept.
    """
    items = with_shingles(benchmark.select("item_id", F.col("text").alias("_text")), F.col("_text"), "item").where(
        F.size("item") > 0
    )
    items = materialize(items.select("item_id", "item", F.size("item").alias("size"), simhash(F.col("item")).alias("print")))
    seeds = items.select("size", F.posexplode_outer("item").alias("at", "shingle")).distinct()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    # The size is taken first: next to the explode, every row would carry the whole array.
    sized = with_shingles(texts, F.col("_text"), "_all").select("_key", F.size("_all").alias("n"), "_all")
    spread = sized.select("_key", "n", F.posexplode_outer("_all").alias("place", "shingle"))
    start = F.greatest(F.least(F.col("place") - F.col("at"), F.col("n") - F.col("size")), F.lit(0))
    windows = materialize(spread.join(seeds, "shingle").select("_key", "size", start.alias("start")).distinct())

    held = with_near_keys(texts, "_key", windows.select("_key"))
    per_doc = windows.groupBy(F.col("_key").alias("_held")).agg(F.collect_set(F.struct("start", "size")).alias("_windows"))
    # Texts are shorter than their shingles, so these are made after the join.
    found = held.join(per_doc, F.col("_key").eqNullSafe(F.col("_held")))
    cut = let(shingles(F.col("_text")), lambda made: F.transform("_windows", partial(_window, made)))
    cut = found.select("_key", F.explode_outer(cut).alias("w")).select("_key", "w.*")
    printed = materialize(cut.withColumn("print", simhash(F.col("window"))))
    # A passage that many documents share is looked up once.
    near = near_fingerprints(printed.select("size", "print").distinct(), items.select("size", "print").distinct())
    named = near.join(items.withColumnRenamed("print", "item_print"), ["size", "item_print"])
    candidates = printed.join(named, ["size", "print"])
    scored = candidates.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
    return (
        scored.where(F.col("similarity") >= similarity)
        .groupBy(F.col("_key").alias(key), "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def _window(shingles: Column, w: Column) -> Column:
    return F.struct(w["size"].alias("size"), F.slice(shingles, w["start"] + 1, w["size"]).alias("window"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item.

    Every row is judged by its own text, so null and repeated ids don't matter.
    """
    rows = docs.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("digest"))
    texts = docs.select(F.sha2(text, 256).alias("digest"), F.col(text).alias("text"))
    found = materialize(benchmark_matches(texts, benchmark, key="digest").select("digest").distinct())
    return without_keys(rows, "digest", found).select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and their similarity."""
    return benchmark_matches(
        spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark"))
    )
