"""Joins that leave most rows where they are.

Where long rows are looked up by few keys, the keys set bits in a table of
fixed size, which is broadcast.  A row whose bit is not set has none of the
keys.  Only the others, those with a key and a few that share a bit with one,
are shuffled to be compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.context import materialize

_WORDS = 1 << 17


def _place(key: Column, seed: int) -> tuple[Column, Column]:
    """The word of the table that holds a key's bit, and the bit's number there."""
    digest = F.xxhash64(key, F.lit(seed))
    return F.pmod(F.shiftright(digest, 6), F.lit(_WORDS)), digest.bitwiseAND(F.lit(63)).cast("int")


def _marked(rows: DataFrame, key: str, keys: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``_near``: false for rows that certainly have none of the ``keys``, a table of one column."""
    word, bit = _place(F.col(keys.columns[0]), seed)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    table = keys.select(word.alias("_word"), one.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = _place(F.col(key), seed)
    found = rows.withColumn("_word", word).join(F.broadcast(table), "_word", "left")
    near = F.coalesce(F.call_function("getbit", F.col("_bits"), bit) == 1, F.lit(False))
    return found.withColumn("_near", near).drop("_word", "_bits")


def with_near_keys(rows: DataFrame, key: str, keys: DataFrame, seed: int = 0) -> DataFrame:
    """The rows that have one of the ``keys``, nulls included, and a few others; nothing is shuffled.

    Which others depends on the ``seed``.
    """
    return _marked(rows, key, keys, seed).where("_near").drop("_near")


def without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows that have none of the ``keys``; rows with a null key stay.

    Some keys of other rows share a bit with one of ``keys``.  They are found
    without the rest of their rows and set bits in a table of their own: a row
    that is near to ``keys`` but not to these has one of the keys and goes.
    """
    gone = keys.select(F.col(keys.columns[0]).alias(key))
    others = materialize(with_near_keys(rows.select(key), key, keys).distinct().join(gone, key, "left_anti"))
    marked = _marked(rows, key, keys)
    unsure = with_near_keys(marked.where("_near").drop("_near"), key, others, seed=1).join(gone, key, "left_anti")
    return marked.where("not _near").drop("_near").unionByName(unsure)


def looked_up(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with ``table``, which holds each key once and in ``n`` how many rows have it.

    Keys of more than a thousandth of the ``total`` rows, fewer than a
    thousand, are broadcast, so their rows stay where they are.
    """
    frequent = F.col("n") * 1000 > total
    hot, others = F.broadcast(table.where(frequent)), table.where(~frequent)
    cold = rows.join(hot, key, "left_anti").join(others, key)
    return rows.join(hot, key).unionByName(cold).drop("n")
