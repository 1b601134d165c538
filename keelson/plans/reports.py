"""Run reports: one folder per job with a data profile first and the model's results after it.

A report is a long table (section, item, name, num_value, text_value).  A run
overwrites it with the profile and appends each section as soon as it is
known, so a stopped run leaves a readable beginning and a rerun one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import job_dir, materialize
from keelson.functions.columns import col
from keelson.operators.clustering import assign, fit_settled
from keelson.operators.evaluation import confusion_counts, confusion_matrix, exact_auc, weighted_metrics
from keelson.operators.profile import column_profile
from keelson.operators.scaling import fit_scaler, unscale, z_score
from keelson.operators.workflows import score
from keelson.plans.model_quality import METRICS
from keelson.plans.shoppers import SWEEP_KS, Z_COLUMNS
from keelson.plans.survival import current_split, fit_survival_model
from keelson.plans.tables import SHOPPER_FEATURES, passengers, shoppers, shoppers_used
from keelson.sources.sink import ResultSink

SAMPLE = 10


def _entries(section: str, item: Column, values: dict[str, Column], wide: DataFrame) -> DataFrame:
    """One report row per value; texts and numbers keep their own column."""
    rows = []
    for name, value in values.items():
        text = wide.select(value).schema[0].dataType.simpleString() == "string"
        number = F.lit(None) if text else value
        rows.append(
            F.struct(
                F.lit(name).alias("name"), number.cast("double").alias("num_value"), (value if text else F.lit(None)).cast("string").alias("text_value")
            )
        )
    return wide.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(F.array(*rows)))


def profile_section(df: DataFrame, nulls: bool = True) -> DataFrame:
    """The 'profile' section: per column its type and counts, and what its type allows of mean, deviation, min and max."""
    profile = column_profile(df)
    numbers = [f.name for f in df.schema.fields if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal")]
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    name = F.col("column_name")
    counts = {"n_null": F.col("n_null")} if nulls else {}
    shown = _entries("profile", name, {"data_type": F.col("data_type"), **counts, "n_nonnull": F.col("n_nonnull")}, profile)
    statistics = {"mean": F.col("mean"), "stddev": F.col("stddev"), "min": F.col("min_num"), "max": F.col("max_num")}
    shown = shown.union(_entries("profile", name, statistics, profile.where(name.isin(numbers))))
    return shown.union(_entries("profile", name, {"min": F.col("min_text"), "max": F.col("max_text")}, profile.where(name.isin(texts))))


def passenger_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the feed, train the survival forest and report its held-out metrics and confusion counts.

    Ten sample predictions are written beside the report.
    """
    out = job_dir(spark, "passenger_run_report", tables_dir)
    report = ResultSink(spark, f"{out}/report")
    report.start(profile_section(passengers(spark, tables_dir)))

    train, test = current_split(spark, tables_dir)
    _, model = fit_survival_model(train)
    scored = materialize(score(model, test).select("passenger_id", "survived", "prob_1", "prediction", F.lit("test").alias("item")))
    counts = confusion_counts(scored, ["item"], "survived", "prediction")
    metrics = weighted_metrics(counts, ["item"]).join(exact_auc(scored, ["item"], "survived", "prob_1"), "item")
    report.append(_entries("metrics", F.col("item"), {m: F.col(m) for m in METRICS}, metrics))
    matrix = confusion_matrix(counts, ["item"])
    report.append(_entries("confusion", F.concat(F.lit("actual_"), "actual"), {p: F.col(p) for p in ("pred_0", "pred_1")}, matrix))
    ResultSink(spark, f"{out}/sample").start(scored.drop("item").orderBy("passenger_id").limit(SAMPLE))
    return report.read()


def shopper_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the shoppers, segment them for each k, and report the centers and ten shoppers' segments."""
    report = ResultSink(spark, job_dir(spark, "shopper_run_report", tables_dir))
    report.start(profile_section(shoppers(spark, tables_dir), nulls=False))

    used = materialize(shoppers_used(spark, tables_dir, extra=["gender"]))
    stats = fit_scaler(used, SHOPPER_FEATURES)
    scaled = materialize(used.withColumns({z: z_score(col(f), stats[f]) for f, z in zip(SHOPPER_FEATURES, Z_COLUMNS)}))
    for k, centers in fit_settled(scaled, Z_COLUMNS, SWEEP_KS).items():
        rows = spark.createDataFrame([(i, *c) for i, c in enumerate(centers.coords)], "cluster int, " + ", ".join(f"{z} double" for z in Z_COLUMNS))
        in_units = {f: unscale(F.col(z), stats[f]) for f, z in zip(SHOPPER_FEATURES, Z_COLUMNS)}
        report.append(_entries(f"centers_k{k}", F.col("cluster"), in_units, rows))
        sample = assign(scaled.orderBy("shopper_id").limit(SAMPLE), Z_COLUMNS, centers)
        report.append(_entries(f"sample_k{k}", F.col("shopper_id"), {c: F.col(c) for c in ["gender", *SHOPPER_FEATURES, "cluster"]}, sample))
    return report.read()
