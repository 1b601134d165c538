"""Feature vectors over categories of any number, encoded by joins.

A model that is saved and loaded keeps its categories as a list, which must
fit in memory.  Here they stay a table: every distinct value with its index by
falling count.  Rows look their index up by joins and carry it into sparse
vectors, so a column may have as many categories as a vector has slots.

Because indexes fall with the count, the first ``COMMON`` categories are the
ones that could fill a task of their own.  These few are broadcast; only rows
with rarer values are shuffled by value, and none of those holds more than a
``COMMON``-th of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.context import materialize
from keelson.operators.features import category_index
from keelson.operators.workflows import FittedEncoding, Roles, fit_fills

COMMON = 10_000
_SPREAD = 1024


def with_category_index(df: DataFrame, column: str, categories: DataFrame, output: str, common: int = COMMON) -> DataFrame:
    """Add the index of each row's value; null for nulls and for values that ``categories`` lacks.

    ``categories`` has the columns ``category`` and ``category_index``.
    """
    known = categories.select(F.col("category").alias("_value"), F.col("category_index").alias("_index"))
    frequent = known.where(F.col("_index") < common).withColumnsRenamed({"_value": "_frequent", "_index": "_first"})
    found = df.join(F.broadcast(frequent), F.col(column) == F.col("_frequent"), "left")
    # Rows that need no second look carry a number instead of -1, which spreads them over the tasks.
    done = F.col("_first").isNotNull() | F.col(column).isNull()
    found = found.withColumn("_place", F.when(done, F.pmod(F.monotonically_increasing_id(), F.lit(_SPREAD))).otherwise(-1))
    rare = known.where(F.col("_index") >= common).withColumn("_rare_place", F.lit(-1).cast("long"))
    both = found.join(rare, (F.col(column) == F.col("_value")) & (F.col("_place") == F.col("_rare_place")), "left")
    return both.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce("_first", "_index").alias(output))


@dataclass(frozen=True)
class JoinedEncoding:
    """Fill values, the table of all categories, and how many each column has."""

    fills: FittedEncoding
    categories: DataFrame
    sizes: dict[str, int]

    def slots(self) -> DataFrame:
        """(slot, feature): the name of every slot; a category's is its column, ``=`` and its value."""
        roles = self.fills.roles
        names = [F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature")) for i, c in enumerate(roles.numeric)]
        one = self.categories.sparkSession.range(1)
        numbers = one.select(F.inline(F.array(*names))) if names else one.select(F.lit(0).alias("slot"), F.lit("").alias("feature")).limit(0)
        offset, start = F.lit(0), len(roles.numeric)
        for i, c in enumerate(roles.categorical):
            offset = F.when(F.col("column_name") == f"_fc{i}", F.lit(start)).otherwise(offset)
            start += self.sizes.get(f"_fc{i}", 0)
        column = F.element_at(F.array(*map(F.lit, roles.categorical)), F.substring("column_name", 4, 9).cast("int") + 1)
        named = self.categories.select(
            (offset + F.col("category_index")).cast("int").alias("slot"), F.concat(column, F.lit("="), "category").alias("feature")
        )
        return numbers.union(named)

    def encode(self, df: DataFrame, output: str = "features", common: int = COMMON) -> DataFrame:
        """Add the vector of all slots; a value that training rows lack encodes as all zeros."""
        roles = self.fills.roles
        rows = SQLTransformer(statement=self.fills.statement()).transform(df)
        indexes, slots = [], []
        for i in range(len(roles.categorical)):
            size = self.sizes.get(f"_fc{i}", 0)
            if not size:
                continue
            own = self.categories.where(F.col("column_name") == f"_fc{i}")
            rows = with_category_index(rows, f"_fc{i}", own, f"_fi{i}", common)
            # One index more than there are categories stands for unknown values; the encoder gives it no slot.
            nominal = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            rows = rows.withColumn(f"_fi{i}", F.coalesce(f"_fi{i}", F.lit(float(size)))).withMetadata(f"_fi{i}", nominal)
            indexes.append(f"_fi{i}")
            slots.append(f"_fh{i}")
        if indexes:
            rows = OneHotEncoder(inputCols=indexes, outputCols=slots).fit(rows.limit(0)).transform(rows)
        numbers = [f"_f{i}" for i in range(len(roles.numeric))]
        encoded = VectorAssembler(inputCols=[*numbers, *slots], outputCol=output).transform(rows)
        return encoded.select(*[F.col(f"`{c}`") for c in df.columns], output)


def fit_joined_encoding(train: DataFrame, roles: Roles) -> JoinedEncoding:
    """Learn fill values and the category table from training rows; only one count per column reaches the Spark driver."""
    fills = fit_fills(train, roles)
    filled = SQLTransformer(statement=fills.statement()).transform(train)
    categories = materialize(category_index(filled, [f"_fc{i}" for i in range(len(roles.categorical))]))
    sizes = {r["column_name"]: r["count"] for r in categories.groupBy("column_name").count().collect()}
    return JoinedEncoding(fills, categories, sizes)
