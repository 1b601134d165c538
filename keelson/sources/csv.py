"""Reading CSV files with a header into a DataFrame.

Spark's CSV reader defaults to a backslash escape, which leaves RFC 4180
doubled quotes (``"A, B (""C"")"``) in the value; here the escape is the
quote itself so such fields read as ``A, B ("C")``.  Passing a schema skips
the extra pass that type inference costs on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    escape: str = '"',
    header: bool = True,
) -> DataFrame:
    """Read CSV files with a header; empty fields become null; types inferred unless a schema is given."""
    reader = spark.read.option("header", header).option("escape", escape).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
