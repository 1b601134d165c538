"""What the passenger data says apart from any forest: effects on survival, and drift of new manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import materialize
from keelson.operators.clean import fit_medians, fit_modes
from keelson.operators.drift import feature_drift
from keelson.operators.odds import fit_log_odds, with_odds_ratios
from keelson.plans.manifests import manifest_lines
from keelson.plans.tables import current_passengers
from keelson.sources.manifest import classify_lines, typed_rows

NUMBERS = ["pclass", "age", "sibsp", "parch", "fare"]
WORDS = ["sex", "embarked"]


def manifest_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each manifest file's passengers lie from the current ones, per feature of the survival forest.

    (file_name, feature, n, n_missing, distance).  A file far from what the
    forest learned from should be looked at before its scores are used.
    """
    lines = typed_rows(classify_lines(manifest_lines(spark, tables_dir)), ["file_name"])
    arrived = materialize(lines.select("file_name", *NUMBERS, *WORDS))
    known = materialize(current_passengers(spark, tables_dir, [*NUMBERS, *WORDS]))
    return feature_drift(arrived, known, "file_name", NUMBERS, WORDS)


def survival_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios of class, sex, age, family, fare and port for survival, with 95% intervals.

    Ports are compared with the most frequent one.  A port where all or none
    survived has no finite effect: its row is null, and its passengers are left out.
    """
    people = materialize(current_passengers(spark, tables_dir, ["survived", *NUMBERS, *WORDS]))
    usual = fit_modes(people, ["embarked"])["embarked"]
    medians = fit_medians(people, ["age", "fare"], exact=True)
    filled = people.fillna({**medians, "embarked": usual})
    ports = filled.groupBy("embarked").agg(F.min("survived"), F.max("survived")).orderBy("embarked").collect()
    one_sided = [port for port, low, high in ports if low == high and port != usual]
    terms = {c: F.col(c) for c in NUMBERS}
    terms["female"] = (F.lower(F.regexp_replace("sex", r"^\s+|\s+$", "")) == "female").cast("int")
    terms |= {f"embarked={p}": (F.col("embarked") == p).cast("int") for p, *_ in ports if p != usual and p not in one_sided}
    fitted = fit_log_odds(filled.where(~F.col("embarked").isin(one_sided)), F.col("survived"), terms)
    unknown = spark.createDataFrame([(f"embarked={p}", None, None) for p in one_sided], fitted.schema)
    return with_odds_ratios(fitted.union(unknown))
