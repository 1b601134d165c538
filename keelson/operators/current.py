"""Collapse a load feed into one current row per key.

A feed holds several loads of the same entity; the current row is the one
with the greatest load time.  This is one hash-partitioned aggregation on
the key: each map task keeps only its latest row per key before the
shuffle, so repeats and corrections shrink the data before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import col


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: str,
    count_as: str | None = None,
    sum_columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by``, all columns unchanged.

    Rows tied on (key, order_by) are resolved by the remaining columns, so the
    result never depends on arrival order.  With ``count_as``, adds the number
    of stored rows of the key, repeats included.  ``sum_columns`` are summed
    over all rows of the key instead of taken from the latest row (for
    example load counts from earlier partial results); all of it is one
    aggregation.
    """
    summed = list(sum_columns or [])
    others = [c for c in df.columns if c not in (key, order_by, *summed)]
    packed = F.struct(col(order_by).alias(order_by), *[col(c).alias(c) for c in others])
    aggs = [F.max(packed).alias("_row")]
    aggs += [F.sum(col(c)).cast("bigint").alias(c) for c in summed]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    latest = df.groupBy(col(key).alias(key)).agg(*aggs)
    out = [col(key)]
    for c in df.columns:
        if c == key:
            continue
        out.append(col(c) if c in summed else F.col("_row")[c].alias(c))
    if count_as:
        out.append(col(count_as))
    return latest.select(*out)
