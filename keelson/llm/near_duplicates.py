"""Near-duplicate documents by SimHash fingerprints and a positional byte index.

Each text becomes one 64-bit fingerprint.  Two fingerprints that differ in at
most ``max_bits`` bits must agree on at least ``8 - max_bits`` of their eight
bytes, whatever the bits are.  The index therefore keys every distinct
fingerprint by groups of byte positions chosen so that any guaranteed set of
agreeing positions holds one whole group; pairs that meet there have their
agreeing bytes tallied, and only pairs reaching the guaranteed number are
compared bit by bit.  No link within the distance is lost.

Equal texts share a fingerprint and are folded into one before the index, so
a group of a million copies costs one index entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import materialize, table_path
from keelson.llm.components import connected_components
from keelson.llm.few_keys import looked_up, without_keys

SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLOCK = 1 << 15


def simhash(text: str | None, words_per_shingle: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = max(len(words) - words_per_shingle + 1, 1)
    spans = map(slice, starts[:last], (e - 1 for e in ends[min(words_per_shingle, len(words)) - 1 :]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), dtype="<u8", count=last
    )
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, last, _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, words_per_shingle: int, text: str = "text", name: str = "simhash") -> DataFrame:
    """Add each text's fingerprint as a signed long column."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((simhash(t, words_per_shingle) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(values.view(np.int64))

    return docs.withColumn(name, fingerprint(F.col(text)))


def covering_groups(agreeing: int, positions: int = 8) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``agreeing`` positions hold at least one whole group.

    A group holds one position fewer than are sure to agree: for four agreeing
    bytes, three positions or 24 key bits.  Groups are picked greedily until
    every possible set of agreeing positions is covered.
    """
    if not 1 <= agreeing <= positions:
        raise ValueError("the bit distance must be between 0 and 7")
    size = max(1, agreeing - 1)
    open_sets = {frozenset(c) for c in combinations(range(positions), agreeing)}
    groups = []
    while open_sets:
        best = max(combinations(range(positions), size), key=lambda g: sum(s.issuperset(g) for s in open_sets))
        groups.append(best)
        open_sets = {s for s in open_sets if not s.issuperset(best)}
    return groups


def _mask(group: tuple[int, ...]) -> Column:
    """The bits of a group of byte positions, as a signed long."""
    bits = sum(255 << 8 * position for position in group)
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def fingerprint_links(prints: DataFrame, max_bits: int, name: str = "simhash") -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits.

    A posting is one group's bytes of a fingerprint.  Pairs that agree in
    several groups are taken from the first of them only.
    """
    agreeing = 8 - max_bits
    masks = [_mask(group) for group in covering_groups(agreeing)]
    postings = F.array(*[F.struct(F.lit(i).alias("no"), F.col(name).bitwiseAND(m).alias("part")) for i, m in enumerate(masks)])
    index = prints.select(name, F.inline(postings))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    tally = sum((differing.bitwiseAND(_mask((p,))) == 0).cast("int") for p in range(8))
    first = F.coalesce(*[F.when(differing.bitwiseAND(m) == 0, i) for i, m in enumerate(masks)])
    near = (tally >= agreeing) & (F.bit_count(differing) <= max_bits) & (first == F.col("no"))
    left = index.withColumnRenamed(name, "a")
    right = index.withColumnRenamed(name, "b")
    return left.join(right, ["no", "part"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: key, ``simhash`` and ``component_id``, the smallest key it is linked to.

    Links are transitive.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Repeated rows come back as often as they came in.
    Rows with a null key keep their fingerprint and join their group, whose
    id is the smallest key that is not null (null if the group has none).
    """
    prints = materialize(with_simhash(docs.select(key, text), words_per_shingle, text).select(key, "simhash"))
    distinct = materialize(prints.groupBy("simhash").agg(F.min(key).alias("smallest"), F.count("*").alias("n")))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    linked = materialize(
        distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    )
    ids = linked.groupBy("root").agg(F.min("smallest").alias("component_id"), F.count("*").alias("n"))
    labels = looked_up(linked.select("root", "simhash", F.col("n").alias("copies")), ids, "root", linked.count())
    labels = materialize(labels.select("simhash", "component_id", F.col("copies").alias("n")))
    return looked_up(prints, labels, "simhash", prints.count()).select(key, "simhash", "component_id")


def keep_one_per_group(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, key: str = "doc_id") -> DataFrame:
    """The documents without near-duplicates: of each group one row stays.

    It is the one with the smallest key; a null key comes last, and of rows
    with equal keys the first stays.  Every row is judged by its own text.
    """
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(docs.select(F.struct("*").alias("row"), order.alias("order")))
    groups = near_duplicate_groups(rows.select("order", "row.text"), words_per_shingle, max_bits, "order")
    repeats = materialize(groups.where("order != component_id").select("order.row"))
    return without_keys(rows.select(F.col("row").alias("kept"), "order.row"), "row", repeats).select("kept.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprint in hex and the group's smallest doc_id."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
