"""Passenger survival: keyed split, training-only feature fitting, random forest, evaluation.

Current passengers are split by a hash of passenger_id (about 20% test), so
membership never depends on layout.  Everything learned - fill values for
age, fare and port, and the categories of sex and port - comes from the
training rows only, so changing test rows never changes the model.

Features, in slot order: pclass, age, sibsp, parch, fare (missing age or
fare take the training lower median), then one slot per training category
of sex and then of port (missing port takes the training mode), categories
ordered by falling training count with ties by code point; an unseen
category gives all zeros.

The fitted encoding and the forest form one MLlib ``PipelineModel``
(``keelson.operators.workflows``) that is saved with the job's outputs and
loaded by other jobs, for example the streaming scorer.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import job_dir, materialize
from keelson.operators.category_join import fit_joined_encoding
from keelson.operators.features import assemble_vector, category_index, one_hot
from keelson.operators.forest import feature_importances, tree_shapes
from keelson.operators.profile import column_modes
from keelson.operators.quantiles import exact_lower_quantile_values
from keelson.operators.split import is_test, split_label
from keelson.operators.workflows import (
    FittedEncoding,
    Roles,
    classification_workflow,
    fit_classifier,
    fit_feature_pipeline,
    score,
)
from keelson.plans.model_quality import write_model_results
from keelson.plans.tables import current_passengers, passengers
from keelson.sources.sink import ResultSink

NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
FILLED_NUMERIC = ["age", "fare"]
CATEGORICAL = ["sex", "embarked"]
FOREST = {"num_trees": 100, "max_depth": 5, "seed": 42, "impurity": "gini"}
SPLIT_SEED = 42
TEST_FRACTION = 0.2


ROLES = Roles(
    key="passenger_id",
    label="survived",
    numeric=NUMERIC,
    categorical=CATEGORICAL,
    median_filled=FILLED_NUMERIC,
    mode_filled=["embarked"],
)


def current_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) current passengers, split by the hash of passenger_id.

    The current passengers are materialized once: fitting reads the training
    rows several times and scoring reads the test rows again.
    """
    cur = current_passengers(spark, tables_dir, ["survived", *NUMERIC, *CATEGORICAL])
    cur = materialize(cur.withColumn("_test", is_test(F.col("passenger_id"), SPLIT_SEED, TEST_FRACTION)))
    return cur.where(~F.col("_test")).drop("_test"), cur.where(F.col("_test")).drop("_test")


def fit_survival_model(train: DataFrame) -> tuple[FittedEncoding, PipelineModel]:
    """Fit the encoding and the forest on training passengers; one pipeline model holds both."""
    return fit_classifier(train, ROLES, **FOREST)


# ---- jobs -------------------------------------------------------------------------------


def passenger_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(passenger_id, split): every distinct passenger in 'train' or 'test'."""
    ids = passengers(spark, tables_dir).select("passenger_id").distinct()
    return ids.withColumn("split", split_label(F.col("passenger_id"), SPLIT_SEED, TEST_FRACTION))


# Test when the first 8 hex digits of md5('42:' || id) mod 10000 are at least 8000.
TRAIN_TEST_SPLIT_SQL = """
SELECT passenger_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8))::BIGINT % 10000 >= 8000
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT passenger_id FROM passengers)
"""

# Current training passengers, as DuckDB common table expressions.
TRAIN_PASSENGERS_SQL = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) AS rn FROM passengers
  ) WHERE rn = 1
),
split AS (
  SELECT *, ('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8))::BIGINT % 10000 >= 8000 AS is_test
  FROM current
),
train AS (SELECT * FROM split WHERE NOT is_test)"""


def training_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column_name, num_value, text_value): training lower medians of age and fare, mode of embarked."""
    train, _ = current_split(spark, tables_dir)
    medians = exact_lower_quantile_values(train, FILLED_NUMERIC, 0.5)
    mode_rows = column_modes(train, ["embarked"]).collect()
    mode = mode_rows[0]["mode"] if mode_rows else None
    rows = [(c, medians.get(c), None) for c in FILLED_NUMERIC] + [("embarked", None, mode)]
    return spark.createDataFrame(rows, "column_name string, num_value double, text_value string")


FIT_FILL_VALUES_SQL = f"""
WITH {TRAIN_PASSENGERS_SQL}
SELECT 'age' AS column_name, quantile_disc(age, 0.5) FILTER (WHERE NOT isnan(age)) AS num_value,
       NULL::VARCHAR AS text_value FROM train
UNION ALL
SELECT 'fare', quantile_disc(fare, 0.5) FILTER (WHERE NOT isnan(fare)), NULL FROM train
UNION ALL
SELECT 'embarked', NULL,
       (SELECT embarked FROM train WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, embarked LIMIT 1)
"""


def training_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column_name, category, n, category_index) for sex and embarked over training passengers."""
    train, _ = current_split(spark, tables_dir)
    return category_index(train, CATEGORICAL).select("column_name", "category", "n", "category_index")


STRING_INDEX_SQL = f"""
WITH {TRAIN_PASSENGERS_SQL},
counts AS (
  SELECT 'sex' AS column_name, sex AS category, count(*) AS n FROM train WHERE sex IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'embarked', embarked, count(*) FROM train WHERE embarked IS NOT NULL GROUP BY 2
)
SELECT column_name, category, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS DOUBLE) AS category_index
FROM counts
"""


def port_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(passenger_id, embarked, embarked_index, embarked_vec): index and drop-last one-hot of the port."""
    cur = current_passengers(spark, tables_dir, ["embarked"]).where(F.col("embarked").isNotNull())
    ports = category_index(cur, ["embarked"]).select(
        F.col("category").alias("embarked"), F.col("category_index").alias("embarked_index")
    )
    slots = one_hot(F.col("embarked_index"), ports.count() - 1)
    return cur.join(ports, "embarked").select("passenger_id", "embarked", "embarked_index", slots.alias("embarked_vec"))


def numeric_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(passenger_id, features): [pclass, age, sibsp, parch, fare] for passengers with all five known."""
    cur = current_passengers(spark, tables_dir, NUMERIC)
    assembled = assemble_vector(cur, NUMERIC, "vec", handle_invalid="skip")
    return assembled.select("passenger_id", vector_to_array("vec").alias("features"))


VECTOR_ASSEMBLE_SQL = """
WITH {current}
SELECT passenger_id, [CAST(pclass AS DOUBLE), age, CAST(sibsp AS DOUBLE), CAST(parch AS DOUBLE), fare] AS features
FROM current
WHERE pclass IS NOT NULL AND age IS NOT NULL AND NOT isnan(age) AND sibsp IS NOT NULL AND parch IS NOT NULL
  AND fare IS NOT NULL AND NOT isnan(fare)
""".replace(
    "{current}",
    """current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) AS rn FROM passengers
  ) WHERE rn = 1
)""",
)


def held_out_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(passenger_id, features) for test passengers, encoded with values fitted on training passengers."""
    train, test = current_split(spark, tables_dir)
    encoded = fit_joined_encoding(train, ROLES).encode(test)
    return encoded.select("passenger_id", vector_to_array("features").alias("features"))


def feature_slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(slot, feature): the name of every slot of the passenger feature vector."""
    train, _ = current_split(spark, tables_dir)
    return fit_joined_encoding(train, ROLES).slots()


def _trained(spark: SparkSession, tables_dir: str):
    train, test = current_split(spark, tables_dir)
    encoding, model = fit_survival_model(train)
    return encoding, model, test


def forest_tree_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tree, depth, n_nodes) of each of the 100 trees of the survival forest."""
    _, model, _ = _trained(spark, tables_dir)
    return tree_shapes(spark, model.stages[-1])


def held_out_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(passenger_id, survived, prob_0, prob_1, prediction) for every test passenger."""
    _, model, test = _trained(spark, tables_dir)
    return score(model, test).select("passenger_id", "survived", "prob_0", "prob_1", "prediction")


def ranked_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(slot, feature, importance, rank): named impurity importances of the survival forest."""
    encoding, model, _ = _trained(spark, tables_dir)
    return feature_importances(spark, model.stages[-1], encoding.slot_names())


def write_survival_run(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Train, score test passengers and write predictions, metrics, confusion, importances, preview and model.

    Every output is overwritten, so a rerun replaces the previous run.
    """
    encoding, model, test = _trained(spark, tables_dir)
    model.write().overwrite().save(f"{out_dir}/model")
    scored = score(model, test).select(
        "passenger_id", "survived", F.col("prob_1").alias("probability"), "prediction"
    )
    predictions = scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    ResultSink(spark, f"{out_dir}/predictions").start(predictions)
    written = ResultSink(spark, f"{out_dir}/predictions").read()
    labelled = written.select(
        F.lit("survival_forest").alias("model_id"),
        F.col("survived").alias("label"),
        "prediction",
        F.col("probability").alias("score"),
    )
    write_model_results(spark, labelled, f"{out_dir}/results")
    ResultSink(spark, f"{out_dir}/importances").start(
        feature_importances(spark, model.stages[-1], encoding.slot_names())
    )
    ResultSink(spark, f"{out_dir}/preview").start(written.orderBy("passenger_id").limit(10))
    ResultSink(spark, f"{out_dir}/feature_names").start(
        spark.createDataFrame(list(enumerate(encoding.slot_names())), "slot int, feature string")
    )


def survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the survival job into its folder and return the written test predictions."""
    out = job_dir(spark, "passenger_survival", tables_dir)
    write_survival_run(spark, tables_dir, out)
    return ResultSink(spark, f"{out}/predictions").read()


def passenger_classification_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic classification workflow on current passengers: held-out predictions.

    (passenger_id, label, prob_0, prob_1, prediction); the workflow also
    returns metrics, confusion counts and importances.
    """
    cur = current_passengers(spark, tables_dir, ["survived", *NUMERIC, *CATEGORICAL])
    return classification_workflow(cur, ROLES, seed=SPLIT_SEED, test_fraction=TEST_FRACTION)["predictions"]


def saved_pipeline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the feature pipeline on training passengers, save it, load it back and encode the test passengers.

    (passenger_id, features): the same slots as the fitted feature vectors,
    produced by the pipeline as another job would load it.
    """
    train, test = current_split(spark, tables_dir)
    _, pipeline = fit_feature_pipeline(train, ROLES)
    folder = f"{job_dir(spark, 'passenger_feature_pipeline', tables_dir)}/pipeline"
    pipeline.write().overwrite().save(folder)
    encoded = PipelineModel.load(folder).transform(test)
    return encoded.select("passenger_id", vector_to_array("features").alias("features"))


def survival_job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the survival job and return its written report as one long table.

    (section, name, value): section 'metrics' (accuracy, weighted precision,
    recall, F1, ROC AUC of the held-out predictions), 'confusion'
    (actual_a_pred_p counts) and 'importance' (one row per named feature slot).
    """
    out = job_dir(spark, "passenger_survival_report", tables_dir)
    write_survival_run(spark, tables_dir, out)
    results = ResultSink(spark, f"{out}/results").read().select("section", "name", "value")
    importances = ResultSink(spark, f"{out}/importances").read().select(
        F.lit("importance").alias("section"), F.col("feature").alias("name"), F.col("importance").alias("value")
    )
    return results.unionByName(importances)
