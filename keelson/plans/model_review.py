"""Reviews of deployed survival models: what they could know, how they compare, and what their scores mean.

All of these read the prediction log, labelled with each passenger's actual
outcome, and deal it by passenger once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.evaluation import best_cutoffs
from keelson.operators.history import as_of_join
from keelson.plans.model_quality import LABELLED_LOG_SQL, labelled_log
from keelson.plans.tables import passengers, read_table

SEEN_COLUMNS = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]


def prediction_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged prediction with the passenger data that was loaded when it was scored.

    For audits, and for training on what a model could really have seen.
    ``n_later_loads`` tells how often the passenger's data was loaded again since.
    """
    log = read_table(spark, tables_dir, "prediction_log").select("log_id", "model_id", "passenger_id", "scored_at")
    loads = passengers(spark, tables_dir).select("passenger_id", "loaded_at", *SEEN_COLUMNS)
    joined = as_of_join(log, loads, "passenger_id", "log_id", "scored_at", "loaded_at", SEEN_COLUMNS, "n_later_loads")
    return joined.select("log_id", "model_id", "passenger_id", "scored_at", "loaded_at", *SEEN_COLUMNS, "n_later_loads")


PREDICTION_INPUTS_SQL = f"""
WITH loads AS (
  SELECT DISTINCT ON (passenger_id, loaded_at) passenger_id, loaded_at, {", ".join(SEEN_COLUMNS)} FROM passengers
),
log AS (SELECT DISTINCT log_id, model_id, passenger_id, scored_at FROM prediction_log)
SELECT log.*, p.loaded_at, {", ".join(f"p.{c}" for c in SEEN_COLUMNS)},
       (SELECT count(*) FROM loads l WHERE l.passenger_id = log.passenger_id AND l.loaded_at > log.scored_at) AS n_later_loads
FROM log ASOF LEFT JOIN loads p ON log.passenger_id = p.passenger_id AND log.scored_at >= p.loaded_at
"""


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two models on the passengers that both have scored: who was right how often.

    The results of one passenger are gathered in one array with an entry per
    model and expanded to pairs there, so the log is not joined with itself.
    ``chi_square`` is McNemar's statistic.
    """
    right = (F.col("prediction") == F.col("label").cast("double")).alias("right")
    latest = F.max(F.struct("scored_at", "log_id", right))["right"].alias("right")
    last = labelled_log(spark, tables_dir).groupBy("passenger_id", "model_id").agg(latest)
    results = last.groupBy("passenger_id").agg(F.array_sort(F.collect_list(F.struct("model_id", "right"))).alias("results"))
    later = F.slice("results", F.col("place") + 2, F.size("results"))
    firsts = results.select("results", F.posexplode("results").alias("place", "a"))
    pairs = firsts.select("a", F.explode(later).alias("b"))
    a, b = F.col("a.right"), F.col("b.right")
    counted = pairs.groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")).agg(
        F.count("*").alias("n"),
        F.count_if(a & b).alias("n_both_right"),
        F.count_if(a & ~b).alias("n_only_a_right"),
        F.count_if(~a & b).alias("n_only_b_right"),
        F.count_if(~a & ~b).alias("n_both_wrong"),
    )
    gain = F.col("n_only_b_right") - F.col("n_only_a_right")
    apart = F.col("n_only_b_right") + F.col("n_only_a_right")
    return counted.withColumns(
        {"accuracy_gain": gain / F.col("n"), "chi_square": F.when(apart > 0, gain.cast("double") * gain / apart)}
    )


MODEL_COMPARISON_SQL = f"""
WITH {LABELLED_LOG_SQL},
last AS (
  SELECT passenger_id, model_id, arg_max(prediction = label, (scored_at, log_id)) AS ok FROM labelled GROUP BY 1, 2
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n, count_if(a.ok AND b.ok) AS n_both_right,
       count_if(a.ok AND NOT b.ok) AS n_only_a_right, count_if(NOT a.ok AND b.ok) AS n_only_b_right,
       count_if(NOT a.ok AND NOT b.ok) AS n_both_wrong,
       (count_if(NOT a.ok AND b.ok) - count_if(a.ok AND NOT b.ok)) / count(*) AS accuracy_gain,
       CASE WHEN count_if(a.ok <> b.ok) > 0
            THEN pow(count_if(a.ok AND NOT b.ok) - count_if(NOT a.ok AND b.ok), 2) / count_if(a.ok <> b.ok) END AS chi_square
FROM last a JOIN last b ON a.passenger_id = b.passenger_id AND a.model_id < b.model_id
GROUP BY 1, 2
"""


def score_calibration(spark: SparkSession, tables_dir: str, bands: int = 10) -> DataFrame:
    """(model_id, band, n, mean_score, survival_rate): whether scores can be read as probabilities.

    A score is in the band whose lower edge it reaches.  It is compared with
    the edges themselves, as multiplying could round it into the next band.
    """
    score = F.col("score")
    usable = labelled_log(spark, tables_dir).where(~F.isnan(score) & score.between(0.0, 1.0))
    band = sum((score >= F.lit(i / bands)).cast("int") for i in range(1, bands))
    return usable.groupBy("model_id", band.alias("band")).agg(
        F.count("*").alias("n"), F.avg(score).alias("mean_score"), F.avg((F.col("label") == 1).cast("int")).alias("survival_rate")
    )


SCORE_CALIBRATION_SQL = f"""
WITH {LABELLED_LOG_SQL}
SELECT model_id, CAST(len(list_filter(range(1, 10), lambda i: score >= i::DOUBLE / 10)) AS INTEGER) AS band, count(*) AS n,
       avg(score) AS mean_score, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS survival_rate
FROM labelled WHERE NOT isnan(score) AND score BETWEEN 0 AND 1
GROUP BY 1, 2
"""


def score_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible cutoff of each model's score with its confusion counts; ``chosen`` marks the one to use."""
    usable = labelled_log(spark, tables_dir).where(~F.isnan("score"))
    return best_cutoffs(usable, ["model_id"], "label", "score")


SCORE_CUTOFFS_SQL = f"""
WITH {LABELLED_LOG_SQL},
s AS (
  SELECT model_id, score AS cutoff, count_if(label = 1) AS pos, count_if(label = 0) AS neg
  FROM labelled WHERE NOT isnan(score) GROUP BY 1, 2
),
c AS (
  SELECT model_id, cutoff,
         CAST(sum(pos) OVER up AS BIGINT) AS tp, CAST(sum(neg) OVER up AS BIGINT) AS fp,
         CAST(sum(neg) OVER (PARTITION BY model_id) - sum(neg) OVER up AS BIGINT) AS tn,
         CAST(sum(pos) OVER (PARTITION BY model_id) - sum(pos) OVER up AS BIGINT) AS fn
  FROM s WINDOW up AS (PARTITION BY model_id ORDER BY cutoff DESC)
),
f AS (
  SELECT *, (tp + fn) / (tp + fp + tn + fn) * CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END
          + (tn + fp) / (tp + fp + tn + fn) * CASE WHEN tn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END AS weighted_f1
  FROM c
),
best AS (SELECT *, max(weighted_f1) OVER (PARTITION BY model_id) AS top FROM f)
SELECT model_id, cutoff, tp, fp, tn, fn, weighted_f1,
       cutoff = min(cutoff) FILTER (WHERE weighted_f1 >= top - 1e-12) OVER (PARTITION BY model_id) AS chosen
FROM best
"""
