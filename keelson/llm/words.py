"""Words and word shingles of a text as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A lambda that used a computed column directly would compute it again for
    every element whenever the optimizer moves the expression into a filter.
    """
    return F.transform(F.array(value), body)[0]


def shingles(text: Column, size: int = 5) -> Column:
    """The hashes of all runs of ``size`` words, repeats included, as an array of longs.

    Words are runs of letters and digits in lower case.  A text with fewer
    words has one shingle of all its words; a text without words, or a null
    text, has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def runs(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - size, F.lit(0))
        return (
            F.when(
                F.size(hashes) >= size,
                F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[hashes[i + k] for k in range(size)])),
            )
            .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def with_shingles(docs: DataFrame, text: Column, name: str = "shingles", size: int = 5) -> DataFrame:
    """Add the shingles of ``text`` as a column."""
    return docs.withColumn(name, shingles(text, size))
