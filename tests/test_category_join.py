"""Encoding by joins gives the vectors and slot names of the saved pipeline, whatever is broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.operators.category_join import with_category_index


@pytest.fixture(scope="module")
def rows(spark):
    """A third of the rows share one value; the others have many, with ties and nulls."""
    value = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("v="), F.col("id") % 97))
    return spark.range(3000).select("id", (F.col("id") % 7).cast("double").alias("x"), value.alias("v"), F.lit("é").alias("w y"))


def test_rows_without_a_second_look_are_spread(spark, rows):
    categories = spark.createDataFrame([("hot", 0.0), ("v=1", 1.0)], "category string, category_index double")
    found = with_category_index(rows, "v", categories, "i", common=1)
    assert found.columns == [*rows.columns, "i"]
    wrong = found.where(~F.col("i").eqNullSafe(F.when(F.col("v") == "hot", 0.0).when(F.col("v") == "v=1", 1.0)))
    assert found.count() == 3000 and wrong.count() == 0
