"""Categorical encodings and feature vectors.

Categories are counted with a distributed aggregation and ordered by falling
count.  As a table they are ranked by a range sort, so no task holds a whole
column's categories; as the fitted state of a model they form a list, as in
MLlib's StringIndexerModel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.context import materialize
from keelson.functions.columns import col
from keelson.operators.ordering import rank_rows


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, category, n) for every distinct non-null value of each column."""
    long = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("category")) for c in columns]
            )
        )
    )
    return (
        long.where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, category, n, category_index): index 0.0 for the most frequent category.

    Ties go to the smaller value by code point.  All columns are ranked
    together; a column's own indexes start at its first rank.
    """
    order = [F.col("column_name"), F.col("n").desc(), F.col("category")]
    ranked = materialize(rank_rows(category_counts(df, columns), order, "_rank"))
    firsts = ranked.groupBy("column_name").agg(F.min("_rank").alias("_first"))
    placed = ranked.join(F.broadcast(firsts), "column_name")
    return placed.withColumn("category_index", (F.col("_rank") - F.col("_first")).cast("double")).drop("_rank", "_first")


def fit_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Categories per column in index order (falling count, ties by code point), as a model keeps them."""
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(category_counts(df, columns).collect(), key=lambda r: (-r["n"], r["category"])):
        out[r["column_name"]].append(r["category"])
    return out


def one_hot(index: Column, n_slots: int) -> Column:
    """array<double> with 1.0 at ``index`` among ``n_slots`` slots, zeros elsewhere or when unseen."""
    if n_slots <= 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_slots - 1)),
        lambda i: F.when(i.cast("double") == index, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def assemble_vector(df: DataFrame, columns: Sequence[str], output: str = "features", handle_invalid: str = "error") -> DataFrame:
    """MLlib ``VectorAssembler`` over numeric columns; ``handle_invalid='skip'`` drops rows with null or NaN."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid).transform(df)
