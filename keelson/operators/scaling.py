"""Standard scaling: learn mean and sample deviation, scale to z-scores, and scale back.

The statistics are one aggregation (count, mean, sample deviation per
feature) with partial aggregates per task; the scaling itself is a plain
projection.  A feature with zero (or undefined) deviation scales to 0.0,
as MLlib's StandardScaler does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import col


@dataclass(frozen=True)
class FeatureStats:
    n: int
    mean: float | None
    std: float | None


def scaler_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, n, mean, std) over the given rows; std is the sample deviation, null for one row."""
    aggs = []
    for i, c in enumerate(features):
        v = col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.stddev_samp(v).alias(f"_s{i}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"_n{i}").cast("bigint").alias("n"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"),
        )
        for i, c in enumerate(features)
    ]
    return one.select(F.inline(F.array(*rows)))


def fit_scaler(df: DataFrame, features: Sequence[str]) -> dict[str, FeatureStats]:
    """Collect the per-feature statistics (model-sized: three numbers per feature)."""
    return {
        r["feature"]: FeatureStats(int(r["n"]), r["mean"], r["std"])
        for r in scaler_stats(df, features).collect()
    }


def z_score(value: Column, stats: FeatureStats) -> Column:
    """(value - mean) / std, or 0.0 when the deviation is zero or undefined."""
    if stats.std is None or stats.std == 0.0 or stats.mean is None:
        return F.when(value.isNotNull(), F.lit(0.0))
    return (value.cast("double") - F.lit(stats.mean)) / F.lit(stats.std)


def unscale(z: Column, stats: FeatureStats) -> Column:
    """z x std + mean: the inverse of ``z_score``."""
    std = 0.0 if stats.std is None else stats.std
    return z * F.lit(std) + F.lit(stats.mean)


def standardize(df: DataFrame, stats: Mapping[str, FeatureStats], names: Mapping[str, str]) -> DataFrame:
    """Add a z-score column per feature; ``names`` maps feature -> output column."""
    return df.withColumns({names[f]: z_score(col(f), s) for f, s in stats.items()})
