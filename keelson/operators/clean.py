"""Missing-value handling: sparse-column removal, fill-value fitting and imputation.

Fitting returns small driver-side state (one value per column); applying
it is a single projection that Spark fuses into the scan's code-generated
stage.  Null and, for floating-point columns, NaN count as missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import col, is_missing
from keelson.operators.profile import column_modes
from keelson.operators.quantiles import DEFAULT_ACCURACY, exact_lower_quantile_values


def sparse_columns(df: DataFrame, threshold: float = 0.7) -> list[str]:
    """Columns whose share of null rows is strictly above ``threshold`` (one pass)."""
    one = df.agg(*[F.avg(col(c).isNull().cast("double")).alias(f"_f{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if one[f"_f{i}"] is not None and one[f"_f{i}"] > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Drop every column that is more than ``threshold`` null; rows are kept unchanged."""
    sparse = set(sparse_columns(df, threshold))
    return df.select(*[col(c) for c in df.columns if c not in sparse])


def fit_medians(df: DataFrame, columns: Sequence[str], exact: bool = False, accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Median fill value per column over known values.

    ``exact=False`` gives the approximate median (an observed value within rank
    error 1 / accuracy) from one sketch pass; ``exact=True`` the lower median.
    Raises for a column without any known value, naming it.
    """
    if exact:
        values = exact_lower_quantile_values(df, columns, 0.5)
    else:
        from keelson.operators.quantiles import approx_quantiles

        rows = approx_quantiles(df, columns, [0.5], accuracy).collect()
        values = {r["column_name"]: r["value"] for r in rows}
    missing = [c for c in columns if values.get(c) is None]
    if missing:
        raise ValueError(f"no known values to fit a median for: {', '.join(missing)}")
    return values


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value per column, ties to the smallest by code point."""
    rows = column_modes(df, columns).collect()
    values = {r["column_name"]: r["mode"] for r in rows}
    missing = [c for c in columns if values.get(c) is None]
    if missing:
        raise ValueError(f"no values to fit a mode for: {', '.join(missing)}")
    return values


def impute(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace missing values (null, and NaN for floats) with the given per-column fill values."""
    replaced = {}
    for c, value in fills.items():
        data_type = df.schema[c].dataType
        replaced[c] = F.when(is_missing(col(c), data_type), F.lit(value).cast(data_type)).otherwise(col(c))
    return df.withColumns(replaced)


def fill_constant(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null and NaN in numeric columns with a constant."""
    return impute(df, {c: value for c in columns})
