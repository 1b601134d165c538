"""Loading the domain tables and their standard derived views.

* ``passengers`` is a load feed: one row per passenger per load.  The
  *current* passengers are one row per passenger_id - the latest load - and
  most passenger jobs read that view.  Callers name the columns they need
  so that the Parquet scan reads only those.
* ``shoppers`` holds exact repeats; the shoppers *used* for segmentation are
  one row per shopper_id with all three features present.
* ``segment_centers`` holds supplied center sets; it never grows with the
  data and is read as model state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import table_path
from keelson.functions.columns import col
from keelson.operators.current import latest_per_key

PASSENGER_KEY = "passenger_id"
LOAD_TIME = "loaded_at"
SHOPPER_FEATURES = ["age", "annual_income_k", "spending_score"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers")


def current_passengers(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None, count_as: str | None = None
) -> DataFrame:
    """One row per passenger_id: its latest load.  ``columns`` limits what is read and returned."""
    feed = passengers(spark, tables_dir)
    if columns is not None:
        wanted = [PASSENGER_KEY] + [c for c in columns if c not in (PASSENGER_KEY,)]
        if LOAD_TIME not in wanted:
            feed = feed.select(*[col(c) for c in wanted + [LOAD_TIME]])
            return latest_per_key(feed, PASSENGER_KEY, LOAD_TIME, count_as).drop(LOAD_TIME)
        feed = feed.select(*[col(c) for c in wanted])
    return latest_per_key(feed, PASSENGER_KEY, LOAD_TIME, count_as)


def passenger_labels(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """(passenger_id, survived, extra...) once per passenger; these columns are equal on all its loads."""
    feed = passengers(spark, tables_dir)
    return feed.groupBy(PASSENGER_KEY).agg(
        F.max("survived").alias("survived"), *[F.max(c).alias(c) for c in extra]
    )


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers")


def shoppers_used(spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """One row per shopper_id (repeats are identical) with age, income and score all present."""
    df = shoppers(spark, tables_dir).select("shopper_id", *SHOPPER_FEATURES, *extra)
    present = None
    for c in SHOPPER_FEATURES:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present & cond
    return df.where(present).dropDuplicates(["shopper_id"])


def center_sets(spark: SparkSession, tables_dir: str) -> dict[str, list[tuple[int, list[float]]]]:
    """Supplied centers as model state: center_set -> [(cluster_id, [z_age, z_income, z_score])]."""
    centers = read_table(spark, tables_dir, "segment_centers")
    rows = centers.select("center_set", "cluster_id", "z_age", "z_income", "z_score").collect()
    out: dict[str, list[tuple[int, list[float]]]] = {}
    for r in sorted(rows, key=lambda r: (r["center_set"], r["cluster_id"])):
        out.setdefault(r["center_set"], []).append((int(r["cluster_id"]), [r["z_age"], r["z_income"], r["z_score"]]))
    return out
