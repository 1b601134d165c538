"""Documents whose sets of word shingles overlap, found by parity sketches.

Every shingle of a document flips one bit of a sketch of 2^64 bits.  Two
sketches differ in no more bits than the two sets have shingles of their own,
and a required similarity limits that number.  The sketch is cut into more
blocks than may differ, so similar documents agree in several whole blocks,
and each is looked up by only as many blocks as suffice for one of them to be
shared.  A block is kept as the XOR of its set bits.  Size bands fix the
number of blocks: documents that may be similar share a band.

Blocks of shingles that many documents hold say little, so each document is
looked up by its other blocks first.  Documents that meet in a block are not
paired with each other but with one of them; only blocks whose documents are
not all connected by that are searched further.  Every link is confirmed on the
sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import materialize, table_path
from keelson.llm.components import connected_components
from keelson.llm.few_keys import looked_up, with_near_keys, without_keys

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BAND_GROWTH = 4
_SPREAD = 997
# Documents looked at to tell common shingles; they steer the order of lookups, not what is found.
ORDER_SAMPLE = 10_000
_COMMON_FROM = 4
_MOST_COMMON = 1 << 20
_SKETCH_WORDS = 16


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; fewer words than ``size`` are one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = max(len(words) - size + 1, 1)
    starts = [0, *ends[: last - 1].tolist()]
    spans = map(slice, starts, (ends[min(size, len(words)) - 1 :] - 1).tolist())
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(0)), np.uint64, last))


def _may_differ(size: int, percent: int) -> int:
    """Most shingles that are in only one of two sets, one of ``size``, with the required similarity."""
    return size * (100 - percent) // percent


def bands(size: int, percent: int) -> list[int]:
    """Upper size limits of the bands of a set: its own, and the next if a similar larger set may lie there."""
    limits = []
    for largest in (size, size * 100 // percent):
        limit = _BAND_GROWTH
        while limit <= largest:
            limit *= _BAND_GROWTH
        limits.append(limit)
    return sorted(set(limits))


def block_keys(shingles: np.ndarray, limit: int, percent: int, common: np.ndarray) -> np.ndarray:
    """The blocks of a band's sketch by which a set is looked up.

    Blocks with the most shingles outside ``common`` come first, then those
    with the most shingles.  This order depends on the blocks alone, so the
    first block that two similar sets share is among the keys of both.
    """
    most = _may_differ(limit, percent)
    blocks = most + most // 5 + 4
    place = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    parity = np.bitwise_xor.reduceat(shingles, starts)
    held = np.diff(np.append(starts, len(shingles)))
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    telling = np.add.reduceat((common[at] != shingles).astype(np.int64), starts) if len(common) else held
    number = place[starts]
    wanted = _may_differ(len(shingles), percent) + 1
    if len(starts) < wanted:
        empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), number)
        none = np.zeros(len(empty), np.int64)
        number, held, telling = np.append(number, empty), np.append(held, none), np.append(telling, none)
        parity = np.append(parity, none.astype(np.uint64))
    mixed = (parity ^ (number * np.uint64(0x9E3779B97F4A7C15) + held.astype(np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
    keys = mixed ^ (mixed >> np.uint64(32)) ^ np.uint64(limit)
    return keys[np.lexsort((keys, -held, -telling))[:wanted]]


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch folded to a fixed number of bits, which still differ in no more places than the sets."""
    flips = np.bincount((shingles & np.uint64(64 * _SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * _SKETCH_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def _with_sets(texts: DataFrame, size: int) -> DataFrame:
    """(node, shingles, sketch) for rows of (node, text)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
            sketches = _lists([short_sketch(s) for s in found])
            yield pa.RecordBatch.from_arrays([batch.column("node"), _lists(found), sketches], ["node", "shingles", "sketch"])

    return texts.select("node", "text").mapInArrow(sets, "node bigint, shingles array<bigint>, sketch array<bigint>")


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of shingles that several documents of a small sample hold; never more than a fixed number."""
    share = ORDER_SAMPLE / max(texts.count(), 1)
    some = texts.sample(min(share, 1.0), seed=1).select(F.lit(0).cast("long").alias("node"), "text")
    held = _with_sets(some, size).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    often = held.where(F.col("count") >= _COMMON_FROM).orderBy(F.desc("count"), "shingle").limit(_MOST_COMMON)
    return np.sort(np.array([r["shingle"] for r in often.select("shingle").toLocalIterator()], np.int64).view(np.uint64))


def _sketched(texts: DataFrame, size: int, percent: int, common) -> DataFrame:
    """Every row with the size of its set, a name that equal sets share, and its lookup keys."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
            names = pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in found], pa.binary())
            keys = [np.concatenate([block_keys(s, b, percent, common.value) for b in bands(len(s), percent)]) if len(s) else s for s in found]
            counts = pa.array([len(s) for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("body"), counts, names, _lists(keys)], ["key", "body", "n", "name", "keys"]
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(sketches, f"key {key_type}, body bigint, n bigint, name binary, keys array<bigint>")


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per lookup key and document; documents of one task that meet are tied to the first of them.

    Only that first one (``part`` 0) goes on to meet those of other tasks, so
    a block that countless documents share sends few rows to one place.
    """
    for batch in batches:
        lists = batch.column("keys")
        keys = lists.flatten().to_numpy(zero_copy_only=False)
        nodes = np.repeat(batch.column("node").to_numpy(), np.diff(lists.offsets.to_numpy()))
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        pivots = nodes[np.flatnonzero(first)][np.cumsum(first) - 1] if len(keys) else nodes
        part = np.where(first, 0, 1 + pivots % _SPREAD).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(part), pa.array(nodes), pa.array(pivots, mask=first)], ["key", "part", "node", "pivot"]
        )


def _meetings(sketched: DataFrame) -> DataFrame:
    """(key, node, pivot): every document that shares a block, with one of the others that do."""
    rows = sketched.select("node", "keys").mapInArrow(_met, "key bigint, part int, node bigint, pivot bigint")
    least = F.expr("min(node) over (partition by key, part)")
    return rows.select("key", "node", F.coalesce("pivot", least).alias("pivot")).where("node != pivot")


def _nodes(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct nodes in some columns, written, so that a small number is known to be small in joins."""
    return materialize(df.select(F.explode(F.array(*columns)).alias("node")).distinct())


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    pairs = materialize(pairs)
    sets = sets.select("node", "shingles").join(_nodes(pairs, "a", "b"), "node", "left_semi")
    ones = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    others = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    both = pairs.join(ones, "a").join(others, "b")
    sizes = F.size("one").cast("long") + F.size("other")
    shared = F.size(F.array_intersect("one", "other")).cast("long")
    return both.where(100 * shared >= percent * (sizes - shared)).select("a", "b")


def _near_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their short sketches don't rule out; whole sets are fetched for these alone."""
    both = pairs.join(sets.select(F.col("node").alias("a"), _bits("one")), "a").join(sets.select(F.col("node").alias("b"), _bits("other")), "b")
    return both.where(_near("one", "other", percent)).select("a", "b")


def _ordered(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _open(meetings: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, node, root) of the blocks whose documents are not all connected yet."""
    met = meetings.select("key", "node").union(meetings.select("key", F.col("pivot").alias("node"))).distinct()
    placed = materialize(met.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")))
    # Two documents that met have been compared already.
    keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    return placed.join(keys.where("low != high and n > 2").select("key"), "key", "left_semi")


def _linkable(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members that may still have a partner among them, with the size of their set and its short sketch.

    Shingles that no other member holds are missing from every partner.
    """
    members = materialize(members)
    held = sets.join(_nodes(members, "node"), "node", "left_semi")
    alone = held.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    own = alone.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    able = held.join(own, "node", "left").where(100 * (F.size("shingles") - F.coalesce("own", F.lit(0))) >= percent * F.size("shingles"))
    return materialize(members.join(able.select("node", _bits("set")), "node"))


def _bits(name: str) -> Column:
    """The size of a set with its short sketch."""
    return F.struct(F.size("shingles").alias("n"), *[F.col("sketch")[i].alias(f"s{i}") for i in range(_SKETCH_WORDS)]).alias(name)


def _near(one: str, other: str, percent: int) -> Column:
    """Whether two sketches differ in no more bits than sets of these sizes may with the required similarity."""
    differing = sum(F.bit_count(F.col(f"{one}.s{i}").bitwiseXOR(F.col(f"{other}.s{i}"))) for i in range(_SKETCH_WORDS))
    return differing * (100 + percent) <= (100 - percent) * (F.col(f"{one}.n") + F.col(f"{other}.n"))


def _to_pivots(members: DataFrame, percent: int, pivots: int = 4) -> DataFrame:
    """Each block's members paired with a few of them that are drawn by hashing."""
    drawn = members.groupBy("key").agg(
        *[F.min_by(F.struct("node", "root", "set"), F.xxhash64("node", F.lit(i))).alias(f"p{i}") for i in range(pivots)]
    )
    chosen = drawn.select("key", F.explode(F.array_distinct(F.array(*[f"p{i}" for i in range(pivots)]))).alias("pivot"))
    apart = members.join(chosen, "key").where((F.col("root") != F.col("pivot.root")) & _near("set", "pivot.set", percent))
    return apart.select(*_ordered("node", "pivot.node")).distinct()


def _unconnected(members: DataFrame, percent: int) -> DataFrame:
    """The pairs of a block's members that nothing connects so far."""
    others = members.select("key", F.col("node").alias("b"), F.col("root").alias("other"), F.col("set").alias("more"))
    apart = members.join(others, "key").where((F.col("node") < F.col("b")) & (F.col("root") != F.col("other")) & _near("set", "more", percent))
    return apart.select(F.col("node").alias("a"), "b").distinct()


def overlap_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``, the smallest key it is linked to.

    Documents are linked if their distinct shingles have a Jaccard similarity
    of ``percent`` or more; links are transitive.  Null texts and texts without
    words are linked with nothing.  Repeated rows come back as often as they
    came in.  Rows with a null key are linked by their text; their group's id
    is its smallest key that is not null (null if there is none).
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("body"))
    common = spark.sparkContext.broadcast(common_shingles(texts, words_per_shingle))
    rows = materialize(_sketched(texts, words_per_shingle, percent, common).withColumn("row", F.monotonically_increasing_id()))
    nodes = materialize(rows.where("n > 0").groupBy("name").agg(F.min("row").alias("node"), F.min("key").alias("smallest"), F.count("*").alias("n")))
    worded = rows.where("n > 0")
    first = looked_up(worded.select("row", "name"), nodes.where("n > 1").select("name", "node", "n"), "name", rows.count())
    repeats = materialize(first.where("row != node").select("row"))
    distinct = without_keys(worded, "row", repeats).withColumnRenamed("row", "node")
    meetings = materialize(_meetings(distinct))

    named = rows.select(F.col("row").alias("node"), F.col("key").alias("of_key"), F.col("body").alias("of_body"))
    where = materialize(named.join(_nodes(meetings, "node", "pivot"), "node", "left_semi"))
    likely = with_near_keys(texts, "body", where.select("of_body"))
    found = likely.join(where, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("body") == F.col("of_body")))
    sets = materialize(_with_sets(found.select("node", "text").dropDuplicates(["node"]), words_per_shingle))

    met = _near_pairs(meetings.select(*_ordered("node", "pivot")).distinct(), sets, percent)
    links = materialize(_similar(met, sets, percent))
    roots = connected_components(links)
    for further in (_to_pivots, _unconnected):
        members = _linkable(_open(meetings, roots), sets, percent)
        more = materialize(_similar(further(members, percent), sets, percent))
        if not more.isEmpty():
            links = links.union(more)
            roots = connected_components(links)

    rooted = nodes.join(roots, "node", "left").select("name", "smallest", F.coalesce("root", "node").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    labels = rooted.join(ids, "root").select("name", "component_id")
    grouped = rows.select("key", "n", "name").join(labels, "name", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    return grouped.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents with largely the same shingles that every document belongs to."""
    return overlap_groups(spark.read.parquet(table_path(tables_dir, "documents")))
