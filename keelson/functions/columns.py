"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Text that reads wholly as a decimal number: optional sign, digits with an
# optional fraction, or a bare fraction.  No exponent, no spaces, no NaN.
# ``$`` would also match before a last line break.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Text that reads wholly as a base-10 integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def col(name: str) -> Column:
    """Address a column by its exact name, even one holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_missing(c: Column, data_type: DataType) -> Column:
    """True where a value is null, or NaN for floating-point columns."""
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def known_value(c: Column, data_type: DataType) -> Column:
    """The value where it is neither null nor NaN, else null."""
    if is_floating(data_type):
        return F.when(~F.isnan(c), c)
    return c


def decimal_text_value(c: Column) -> Column:
    """A string's value as a double where it reads wholly as a decimal number, else null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def hash_bucket(key: Column, seed: int = 42, buckets: int = 10000) -> Column:
    """Bucket of a key from the MD5 of ``'<seed>:<key>'``: first 8 hex digits mod ``buckets``.

    The bucket depends only on the key's decimal text, never on partitioning
    or row order, so a split built on it is reproducible on any cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def nearest_center(points: Sequence[Column], centers: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Id of the center nearest to the point by Euclidean distance; ties go to the lower id.

    ``centers`` is model state (a handful of fitted or supplied centers), so the
    distances are unrolled into one expression per row instead of joining every
    row with every center.
    """
    if not centers:
        raise ValueError("nearest_center needs at least one center")
    candidates = []
    for center_id, coords in centers:
        if len(coords) != len(points):
            raise ValueError(f"center {center_id} has {len(coords)} coordinates, expected {len(points)}")
        sq = None
        for p, c in zip(points, coords):
            term = (p - F.lit(float(c))) * (p - F.lit(float(c)))
            sq = term if sq is None else sq + term
        candidates.append(F.struct(sq.alias("d"), F.lit(int(center_id)).alias("id")))
    return F.array_min(F.array(*candidates))["id"]


def squared_distance(points: Sequence[Column], coords: Sequence[Column]) -> Column:
    total = None
    for p, c in zip(points, coords):
        term = (p - c) * (p - c)
        total = term if total is None else total + term
    return total
