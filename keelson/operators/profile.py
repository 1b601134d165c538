"""Column profiles: schema, null counts, describe-style statistics, value counts, modes, pivots.

Every profile of many columns is one scan with one aggregation: the
per-column expressions are packed into a single ``agg`` (or the rows are
unpivoted into (column, value) pairs in the same stage, before a partial
aggregation), so adding columns never adds passes over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from keelson.functions.columns import col, decimal_text_value

SCHEMA_PROFILE_SCHEMA = "position int, column_name string, data_type string, nullable boolean"


def schema_profile(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, nullable) for each column; reads no rows."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, SCHEMA_PROFILE_SCHEMA)


def _long_form(per_column: Sequence[Column]) -> Column:
    """Explode an array of per-column structs into one row per column."""
    return F.inline(F.array(*per_column))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, in one pass; NaN and '' are values."""
    aggs = [F.count_if(col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    return one.select(
        _long_form(
            [
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    )


def _is_number(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def column_profile(df: DataFrame) -> DataFrame:
    """Statistics of every column in one aggregation.

    Columns: position, column_name, data_type, n_null, n_nonnull, mean, stddev,
    min_num, max_num, min_text, max_text.  Numeric columns: mean and sample
    deviation over non-null values (NaN included, so NaN propagates), min and
    max numerically with NaN largest.  String columns: mean and deviation over
    the values that read wholly as decimal numbers, min and max by code point.
    Other types: min and max only.  min_text and max_text are Spark's string
    cast of the minimum and maximum.
    """
    aggs: list[Column] = []
    rows: list[Column] = []
    for i, field in enumerate(df.schema.fields):
        c = col(field.name)
        number = _is_number(field)
        text = isinstance(field.dataType, StringType)
        aggs.append(F.count(c).alias(f"_c{i}"))
        if number or text:
            value = c.cast("double") if number else decimal_text_value(c)
            aggs.append(F.avg(value).alias(f"_m{i}"))
            aggs.append(F.stddev_samp(value).alias(f"_s{i}"))
        minmax = number or text or isinstance(
            field.dataType, (TimestampType, TimestampNTZType, DateType, BooleanType)
        )
        if minmax:
            aggs.append(F.min(c).alias(f"_lo{i}"))
            aggs.append(F.max(c).alias(f"_hi{i}"))
        rows.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                (F.col("_rows") - F.col(f"_c{i}")).cast("bigint").alias("n_null"),
                F.col(f"_c{i}").cast("bigint").alias("n_nonnull"),
                (F.col(f"_m{i}") if number or text else F.lit(None)).cast("double").alias("mean"),
                (F.col(f"_s{i}") if number or text else F.lit(None)).cast("double").alias("stddev"),
                (F.col(f"_lo{i}").cast("double") if number else F.lit(None).cast("double")).alias("min_num"),
                (F.col(f"_hi{i}").cast("double") if number else F.lit(None).cast("double")).alias("max_num"),
                (F.col(f"_lo{i}").cast("string") if minmax else F.lit(None).cast("string")).alias("min_text"),
                (F.col(f"_hi{i}").cast("string") if minmax else F.lit(None).cast("string")).alias("max_text"),
            )
        )
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return one.select(_long_form(rows))


def describe_stats(df: DataFrame) -> DataFrame:
    """Typed ``describe()``: numeric and string columns only, numeric and text min/max apart.

    Columns: column_name, n, mean, stddev, min_num, max_num, min_text, max_text.
    """
    keep = [f.name for f in df.schema.fields if _is_number(f) or isinstance(f.dataType, StringType)]
    numeric = {f.name for f in df.schema.fields if _is_number(f)}
    prof = column_profile(df.select(*[col(c) for c in keep]))
    is_num = F.col("column_name").isin(list(numeric)) if numeric else F.lit(False)
    return prof.select(
        "column_name",
        F.col("n_nonnull").alias("n"),
        "mean",
        "stddev",
        "min_num",
        "max_num",
        F.when(~is_num, F.col("min_text")).alias("min_text"),
        F.when(~is_num, F.col("max_text")).alias("max_text"),
    )


def _values_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every row and listed column, values as strings."""
    return df.select(
        _long_form(
            [
                F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n): rows per distinct value, null its own group, values exact."""
    return (
        _values_long(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mode, n): most frequent non-null value, ties to the smallest by code point.

    Counts are aggregated per (column, value) with map-side combining, so a hot
    value never lands whole in one task; the top-1 per column is a second small
    aggregation over the distinct values.  A column without values gives a
    null mode and n 0.
    """
    counts = (
        _values_long(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    empty = df.sparkSession.createDataFrame(
        [(c, None, 0) for c in columns], "column_name string, value string, n bigint"
    )
    best = (
        counts.unionByName(empty)
        .groupBy("column_name")
        .agg(
            F.min(
                F.struct(
                    F.col("value").isNull().alias("nul"),
                    (-F.col("n")).alias("neg_n"),
                    F.col("value").alias("v"),
                )
            ).alias("b")
        )
    )
    return best.select(
        "column_name",
        F.col("b.v").alias("mode"),
        F.when(F.col("b.v").isNull(), F.lit(0)).otherwise(-F.col("b.neg_n")).cast("bigint").alias("n"),
    )


def pivot_counts(df: DataFrame, row_key: str, pivot_column: str, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Row counts by ``row_key`` against a fixed list of ``pivot_column`` values.

    Passing the values skips Spark's discovery job; unlisted values are
    ignored and empty cells are null.  ``names`` renames the value columns.
    """
    wide = df.groupBy(col(row_key).alias(row_key)).pivot(pivot_column, list(values)).count()
    return wide.select(
        col(row_key),
        *[col(str(v)).cast("bigint").alias(name) for v, name in zip(values, names)],
    )
