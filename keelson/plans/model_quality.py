"""Quality of deployed survival models, measured on their prediction log.

The log is labelled with each passenger's actual outcome.  Retried writes
(repeated log_id) count once, entries for unknown passengers or without a
score are left out, and labels and predictions compare as numbers.

Plan shape: the log is hash-partitioned on passenger_id once; de-duplication
on (passenger_id, log_id) and the join with the per-passenger labels both
reuse that partitioning, so the log crosses the network a single time.
Every metric then comes from small aggregates: one (model, label,
prediction) count table for the count-based metrics, and the bucketed exact
AUC over distinct scores.  Within one plan Spark reuses the shared
exchanges, so asking for all metrics does not rescan the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import job_dir, materialize
from keelson.operators.evaluation import confusion_counts, confusion_matrix, exact_auc, weighted_metrics
from keelson.plans.tables import passenger_labels, read_table
from keelson.sources.sink import ResultSink

METRICS = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "roc_auc"]


def labelled_log(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """(log_id, model_id, passenger_id, scored_at, score, prediction, label, extra...) for usable entries."""
    log = read_table(spark, tables_dir, "prediction_log").where(F.col("score").isNotNull())
    log = log.repartition("passenger_id").dropDuplicates(["passenger_id", "log_id"])
    labels = passenger_labels(spark, tables_dir, extra).withColumnRenamed("survived", "label")
    return log.join(labels, "passenger_id")


LABELLED_LOG_SQL = """
labelled AS (
  SELECT l.*, p.label, p.voyage_id FROM (SELECT DISTINCT * FROM prediction_log WHERE score IS NOT NULL) l
  JOIN (SELECT passenger_id, max(survived) AS label, max(voyage_id) AS voyage_id FROM passengers GROUP BY 1) p
  USING (passenger_id)
)"""


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_counts(labelled_log(spark, tables_dir), ["model_id"], "label", "prediction")


def model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, n, accuracy): share of usable log entries whose prediction equals the label."""
    return weighted_metrics(_counts(spark, tables_dir), ["model_id"]).select("model_id", "n", "accuracy")


ACCURACY_SQL = f"""
WITH {LABELLED_LOG_SQL}
SELECT model_id, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM labelled GROUP BY model_id
"""

# Per (model, class): true positives, rows labelled and rows predicted as the class.
_PER_CLASS_SQL = f"""
WITH {LABELLED_LOG_SQL},
classes AS (SELECT DISTINCT model_id, CAST(label AS DOUBLE) AS c FROM labelled),
pc AS (
  SELECT k.model_id, k.c,
         (SELECT count(*) FROM labelled l WHERE l.model_id = k.model_id AND l.label = k.c AND l.prediction = k.c) AS tp,
         (SELECT count(*) FROM labelled l WHERE l.model_id = k.model_id AND l.label = k.c) AS actual,
         (SELECT count(*) FROM labelled l WHERE l.model_id = k.model_id AND l.prediction = k.c) AS predicted,
         (SELECT count(*) FROM labelled l WHERE l.model_id = k.model_id) AS total
  FROM classes k
),
prf AS (
  SELECT model_id, actual / total AS w,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
         CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS r
  FROM pc
)"""


def model_weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, weighted_precision): class-weighted precision; not the precision on survivors."""
    return weighted_metrics(_counts(spark, tables_dir), ["model_id"]).select("model_id", "weighted_precision")


WEIGHTED_PRECISION_SQL = _PER_CLASS_SQL + "\nSELECT model_id, sum(w * p) AS weighted_precision FROM prf GROUP BY 1"


def model_weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, weighted_recall): class-weighted recall, which always equals accuracy."""
    return weighted_metrics(_counts(spark, tables_dir), ["model_id"]).select("model_id", "weighted_recall")


WEIGHTED_RECALL_SQL = _PER_CLASS_SQL + "\nSELECT model_id, sum(w * r) AS weighted_recall FROM prf GROUP BY 1"


def model_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, weighted_f1): class-weighted F1, not the harmonic mean of the weighted P and R."""
    return weighted_metrics(_counts(spark, tables_dir), ["model_id"]).select("model_id", "weighted_f1")


WEIGHTED_F1_SQL = (
    _PER_CLASS_SQL
    + "\nSELECT model_id, sum(w * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) AS weighted_f1"
    + " FROM prf GROUP BY 1"
)


def model_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, roc_auc): exact area under the ROC curve of the logged score; ties count half."""
    return exact_auc(labelled_log(spark, tables_dir), ["model_id"], "label", "score")


ROC_AUC_SQL = f"""
WITH {LABELLED_LOG_SQL},
s AS (SELECT model_id, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM labelled GROUP BY 1, 2),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY score
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT model_id,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE))
       END AS roc_auc
FROM c GROUP BY model_id
"""


def model_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, actual, pred_0, pred_1): both actual classes for every model, zero-filled."""
    return confusion_matrix(_counts(spark, tables_dir), ["model_id"], (0, 1))


CONFUSION_MATRIX_SQL = f"""
WITH {LABELLED_LOG_SQL},
frame AS (SELECT DISTINCT model_id, unnest([0, 1]) AS actual FROM labelled)
SELECT f.model_id, f.actual,
       count(l.model_id) FILTER (WHERE l.prediction = 0) AS pred_0,
       count(l.model_id) FILTER (WHERE l.prediction = 1) AS pred_1
FROM frame f LEFT JOIN labelled l ON l.model_id = f.model_id AND l.label = f.actual
GROUP BY 1, 2
"""


def metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, metric, value): the five quality metrics of every model, in long form."""
    labelled = materialize(labelled_log(spark, tables_dir).select("model_id", "label", "prediction", "score"))
    counts = confusion_counts(labelled, ["model_id"], "label", "prediction")
    wide = weighted_metrics(counts, ["model_id"]).join(exact_auc(labelled, ["model_id"], "label", "score"), "model_id", "left")
    return wide.select(
        "model_id",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])),
    )


def metrics_by_voyage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model_id, voyage_id, n, n_correct, n_survived, accuracy) for every model and voyage with entries.

    A voyage may hold a tenth of all passengers; the grouped counts are
    combined per task before the shuffle, so the hot voyage costs no more
    than any other.
    """
    labelled = labelled_log(spark, tables_dir, extra=("voyage_id",))
    return (
        labelled.groupBy("model_id", "voyage_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("n_correct"),
            F.count_if(F.col("label") == 1).alias("n_survived"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))
    )


METRICS_BY_VOYAGE_SQL = f"""
WITH {LABELLED_LOG_SQL}
SELECT model_id, voyage_id, count(*) AS n, count_if(prediction = label) AS n_correct,
       count_if(label = 1) AS n_survived, count_if(prediction = label) / count(*) AS accuracy
FROM labelled GROUP BY 1, 2
"""


def write_model_results(spark: SparkSession, labelled: DataFrame, out_dir: str) -> None:
    """Write the metrics section, then append the confusion section, replacing any earlier run."""
    counts = confusion_counts(labelled, ["model_id"], "label", "prediction")
    metrics = weighted_metrics(counts, ["model_id"]).join(
        exact_auc(labelled, ["model_id"], "label", "score"), "model_id", "left"
    )
    metric_rows = metrics.select(
        F.lit("metrics").alias("section"),
        "model_id",
        F.inline(F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).cast("double").alias("value")) for m in METRICS])),
    )
    cells = counts.select(
        F.lit("confusion").alias("section"),
        "model_id",
        F.format_string("actual_%d_pred_%d", F.col("label").cast("int"), F.col("prediction").cast("int")).alias("name"),
        F.col("n").cast("double").alias("value"),
    )
    frame = counts.select("model_id").distinct().select(
        F.lit("confusion").alias("section"),
        "model_id",
        F.explode(F.array(*[F.lit(f"actual_{a}_pred_{p}") for a in (0, 1) for p in (0, 1)])).alias("name"),
    )
    confusion = frame.join(cells, ["section", "model_id", "name"], "left").select(
        "section", "model_id", "name", F.coalesce("value", F.lit(0.0)).alias("value")
    )
    sink = ResultSink(spark, out_dir)
    sink.start(metric_rows)
    sink.append(confusion)


def model_results_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every model's metrics and confusion counts to its results folder and read them back.

    A rerun overwrites the folder first, so it never holds two copies.
    """
    out = job_dir(spark, "model_results", tables_dir)
    labelled = materialize(labelled_log(spark, tables_dir).select("model_id", "label", "prediction", "score"))
    write_model_results(spark, labelled, out)
    return ResultSink(spark, out).read()
