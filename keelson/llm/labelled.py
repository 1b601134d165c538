"""Which labelled rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A document's fold, fixed by its key alone; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def held_out(key: Column) -> Column:
    """The quarter of documents whose labels are kept for measuring a classifier."""
    return fold(key, 4) == 2
