"""How far groups of rows lie from a reference table, feature by feature.

Numbers are compared by the greatest difference between both sides' shares at
or below any value, words by half the summed differences of their shares.
Both are 0 for equal distributions and 1 for disjoint ones.

The differences of a group can only peak at its own values, so each group is
joined with the reference's shares at those values and never with the whole
reference.  Everything is counted per distinct value before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.context import materialize
from keelson.functions.columns import col, known_value
from keelson.operators.ordering import running_totals


def _known(df: DataFrame, name: str) -> Column:
    return known_value(col(name), df.schema[name].dataType)


def _value_counts(df: DataFrame, groups: Sequence[str], features: Sequence[str], data_type: str, name: str) -> DataFrame:
    """(groups..., feature, value, ``name``): rows per known value."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), _known(df, c).cast(data_type).alias("value")) for c in features])
    values = df.select(*[col(g).alias(g) for g in groups], F.inline(cells)).where("value is not null")
    return values.groupBy(*[col(g) for g in groups], "feature", "value").agg(F.count("*").alias(name))


def _sizes(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """(group, feature, n, n_missing) for every group and feature."""
    counted = df.groupBy(col(group).alias(group)).agg(F.count("*").alias("n"), *[F.count(_known(df, c)).alias(f"_{i}") for i, c in enumerate(features)])
    cells = [F.struct(F.lit(c).alias("feature"), (F.col("n") - F.col(f"_{i}")).alias("n_missing")) for i, c in enumerate(features)]
    return counted.select(col(group), "n", F.inline(F.array(*cells)))


def _share(part: Column, whole: Column) -> Column:
    return part.cast("double") / whole


def feature_drift(df: DataFrame, reference: DataFrame, group: str, numbers: Sequence[str], words: Sequence[str]) -> DataFrame:
    """(group, feature, n, n_missing, distance): each group of ``df`` against the whole reference.

    Null and NaN are missing and take no part in the distance, which is null
    where a group or the reference has no known value.  ``group`` is never null.
    """
    features = [*numbers, *words]
    sizes = materialize(_sizes(df, group, features))
    totals = reference.agg(*[F.count(_known(reference, c)).alias(f"_{i}") for i, c in enumerate(features)]).first()
    known = [(c, totals[i]) for i, c in enumerate(features) if totals[i]]
    whole = df.sparkSession.createDataFrame(known, "feature string, all_there bigint")
    here = sizes.select(col(group), "feature", (F.col("n") - F.col("n_missing")).alias("all_here"))
    scale = here.join(F.broadcast(whole), "feature")

    counts = materialize(_value_counts(df, [group], numbers, "double", "n"))
    there = _value_counts(reference, [], numbers, "double", "m")
    places = there.union(counts.select("feature", "value", F.lit(0).cast("bigint"))).groupBy("feature", "value").agg(F.sum("m").alias("m"))
    steps = running_totals(counts, [group, "feature"], "value", {"n": "n_to_here"})
    steps = steps.join(running_totals(places, ["feature"], "value", {"m": "m_to_here"}), ["feature", "value"]).join(scale, [group, "feature"])
    n, m = F.col("n_to_here"), F.col("m_to_here")
    at = F.abs(_share(n, F.col("all_here")) - _share(m, F.col("all_there")))
    below = F.abs(_share(n - F.col("n"), F.col("all_here")) - _share(m - F.col("m"), F.col("all_there")))
    apart = steps.groupBy(group, "feature").agg(F.max(F.greatest(at, below)).alias("distance"))

    # Words that only the reference has add their own share: all of it, less that of the words here.
    both = _value_counts(df, [group], words, "string", "n").join(
        _value_counts(reference, [], words, "string", "m"), ["feature", "value"], "left"
    )
    both = both.join(scale, [group, "feature"])
    share = _share(F.coalesce("m", F.lit(0)), F.col("all_there"))
    more = F.sum(F.abs(_share(F.col("n"), F.col("all_here")) - share) - share)
    mixed = both.groupBy(group, "feature").agg(F.greatest((1 + more) / 2, F.lit(0.0)).alias("distance"))
    return sizes.join(apart.union(mixed), [group, "feature"], "left").select(col(group), "feature", "n", "n_missing", "distance")
