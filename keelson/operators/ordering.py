"""Global ranking and top-k without funnelling rows through one task.

``rank_rows`` numbers every row 1, 2, 3... in a total order.  A window
without a partition would move all rows to a single task; instead the rows
are range-partitioned and sorted by Spark's distributed sort, the sorted
result is checkpointed so both passes see the same partitions, the rows per
partition are counted (one small row per partition reaches the Spark driver), and
each row's rank is its partition's offset plus its position inside the
partition, both read from ``monotonically_increasing_id`` taken right after
the sort.

``running_totals`` works the same way for sums along an order.

``top_rows`` is Spark's distributed top-k (TakeOrderedAndProject): each
task keeps its own best n rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.context import materialize, shared_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def rank_rows(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Add a gapless 1-based rank in ``order``; ``order`` must be total (end with a unique key)."""
    shared_root(df.sparkSession)  # make sure checkpoint() has a folder
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    pid = F.shiftright(F.col("_pos"), _POSITION_BITS)
    counts = ordered.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["pid"]: r["n"] for r in counts}
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return ordered.drop("_pos").withColumn(rank_name, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), (pid + 1).cast("int"))
    position = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ranked = ordered.withColumn(rank_name, (offset + position + 1).cast("bigint"))
    return ranked.drop("_pos")


def top_rows(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (all if fewer), ranked 1..n."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def running_totals(df: DataFrame, groups: Sequence[str], order: str, sums: dict[str, str]) -> DataFrame:
    """Add, per group, the running sum of each column of ``sums`` up to and including the row, in rising ``order``.

    ``sums`` maps a column to the name of its running sum.  The rows are dealt
    into ranges of (groups, order) and summed within each range; only one
    total per range and group is carried from range to range, so a group that
    holds most rows is spread over many tasks.  ``order`` values must be
    distinct within a group.
    """
    keys = [*groups, "_range"]
    ranged = materialize(df.orderBy(*groups, order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy(*keys).agg(*[F.sum(c).alias(f"_before_{c}") for c in sums])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, *[F.coalesce(F.sum(f"_before_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({name: F.sum(c).over(within) for c, name in sums.items()}).join(carried, keys)
    return summed.withColumns({name: F.col(name) + F.col(f"_before_{c}") for c, name in sums.items()}).select(*df.columns, *sums.values())
