"""Approximate and exact quantiles of numeric columns.

Approximate quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna
sketch merged across partitions); its answer is always an observed value
with rank error at most ``1 / accuracy``.

Exact lower quantiles are found by radix selection.  Values are counted by
sign and binary exponent, the bucket that holds the wanted rank is kept, cut
into equal parts and counted again, until it holds a single value.  Every pass
moves a few thousand counts, whatever the number of rows.  NaN and null are
never values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import col, known_value

DEFAULT_ACCURACY = 10_000
# Parts that a kept bucket is cut into.
PARTS = 4096


def _known(df: DataFrame, name: str):
    return known_value(col(name), df.schema[name].dataType).cast("double")


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """(column_name, probability, value) for each column and probability, in one pass.

    A column without values gives null values.
    """
    probs = [float(p) for p in probabilities]
    aggs = [
        F.percentile_approx(_known(df, c), probs, accuracy).alias(f"_q{i}") for i, c in enumerate(columns)
    ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(p).alias("probability"),
            F.col(f"_q{i}")[j].alias("value"),
        )
        for i, c in enumerate(columns)
        for j, p in enumerate(probs)
    ]
    return one.select(F.inline(F.array(*rows)))


def grouped_approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """(group, probability, n, value) per group with at least one value; n counts non-null values.

    One hash aggregation with partial sketches per map task, so a group holding
    most rows is merged from small sketches rather than shipped whole.
    """
    probs = [float(p) for p in probabilities]
    v = _known(df, value)
    per_group = (
        df.where(col(value).isNotNull())
        .groupBy(col(group).alias(group))
        .agg(F.count(col(value)).alias("n"), F.percentile_approx(v, probs, accuracy).alias("_q"))
    )
    rows = [
        F.struct(F.lit(p).alias("probability"), F.col("_q")[j].alias("value")) for j, p in enumerate(probs)
    ]
    return per_group.select(col(group), "n", F.inline(F.array(*rows))).select(
        col(group), "probability", "n", "value"
    )


def _target_rank(p: float, n: int) -> int:
    """Smallest rank r with r >= p * n, computed exactly."""
    return max(1, math.ceil(Fraction(p).limit_denominator(10**9) * n))


def _magnitude(v: Column) -> Column:
    """A bucket number from sign and binary exponent that never falls as the value rises."""
    exponent = F.floor(F.least(F.log2(F.abs(v)), F.lit(1100.0))) + 1100
    return F.when(v == 0, 0).otherwise(F.signum(v) * exponent).cast("int")


def _part(v: Column, low: float, high: float) -> Column:
    return F.floor((v - F.lit(low)) / F.lit(high - low) * PARTS).cast("int")


def exact_lower_quantiles(df: DataFrame, columns: Sequence[str], p: float = 0.5) -> DataFrame:
    """(column_name, n, value): the smallest value v with at least p x n known values at or below v.

    For p = 0.5 this is the lower median (2 for 1, 2, 3, 4).  A column
    without values gives n 0 and a null value.  Whole numbers of a usual size
    take two or three passes over ``df``, and no value takes more than seven.
    """
    found: dict[str, tuple[int, float | None]] = {c: (0, None) for c in columns}
    # Per column that is still open: its bucket, the rank wanted in it, and all values.
    kept: dict[str, tuple[Column, Column, int, int]] = {c: (F.lit(True), _magnitude(_known(df, c)), 0, 0) for c in columns}
    while kept:
        cells = [
            F.struct(F.lit(c).alias("name"), F.when(inside, bucket).alias("bucket"), F.when(inside, _known(df, c)).alias("v"))
            for c, (inside, bucket, _, _) in kept.items()
        ]
        values = df.select(F.inline(F.array(*cells))).where("v is not null")
        counted = values.groupBy("name", "bucket").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        buckets: dict[str, list] = {}
        for row in sorted(counted.collect(), key=lambda r: r["bucket"]):
            buckets.setdefault(row["name"], []).append(row)
        for c, (_, _, rank, n) in list(kept.items()):
            del kept[c]
            if c not in buckets:
                continue
            n = n or sum(b["n"] for b in buckets[c])
            rank = rank or _target_rank(p, n)
            for b in buckets[c]:
                if rank <= b["n"]:
                    break
                rank -= b["n"]
            found[c] = (n, b["low"])
            if b["low"] < b["high"]:
                v = _known(df, c)
                kept[c] = (v.between(b["low"], b["high"]), _part(v, b["low"], b["high"]), rank, n)
    return df.sparkSession.createDataFrame([(c, *v) for c, v in found.items()], "column_name string, n bigint, value double")


def exact_lower_quantile_values(df: DataFrame, columns: Sequence[str], p: float = 0.5) -> dict:
    """The exact lower quantiles as a dict column -> value (None for a column without values)."""
    return {r["column_name"]: r["value"] for r in exact_lower_quantiles(df, columns, p).collect()}
