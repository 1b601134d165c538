"""Shopper segmentation: scaling, k-means, assignment to supplied centers, and segment summaries.

The shoppers used are one row per shopper_id (exact repeats dropped) with
age, annual income and spending score all present, values as stored.  The
three features are standardized by their mean and sample deviation over
those rows - three numbers per feature, fitted once and applied as a
projection.

Plan shape: de-duplication is the only shuffle of the shopper rows.
Assignment to k centers is one expression per row (no join with the
centers), and every per-segment summary is a hash aggregation combined per
task before its shuffle, so a segment holding most shoppers does not
become one hot task.  Tables that k-means passes over many times are
checkpointed to the shared folder first, which also cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import job_dir, materialize
from keelson.functions.columns import utc_date
from keelson.operators.clustering import (
    Centers,
    adjusted_rand,
    assign,
    assign_sets,
    cluster_summary,
    fit_kmeans,
    fit_kmeans_many,
    fit_settled,
    grid_bins,
    solution_quality,
)
from keelson.operators.profile import column_profile
from keelson.operators.scaling import FeatureStats, fit_scaler, scaler_stats, unscale, z_score
from keelson.operators.workflows import segmentation_workflow
from keelson.plans.tables import SHOPPER_FEATURES, center_sets, read_table, shoppers, shoppers_used
from keelson.sources.sink import ResultSink

Z_COLUMNS = ["z_age", "z_income", "z_score"]
UNIT_COLUMNS = ["age", "income_k", "spending_score"]
SWEEP_KS = (3, 5)

# One row per shopper with all three features, as a DuckDB common table expression.
SHOPPERS_USED_SQL = """
used AS (
  SELECT DISTINCT shopper_id, age, annual_income_k, spending_score FROM shoppers
  WHERE age IS NOT NULL AND annual_income_k IS NOT NULL AND spending_score IS NOT NULL
),
stats AS (
  SELECT avg(age) AS m_a, stddev_samp(age) AS s_a, avg(annual_income_k) AS m_i, stddev_samp(annual_income_k) AS s_i,
         avg(spending_score) AS m_s, stddev_samp(spending_score) AS s_s FROM used
),
z AS (
  SELECT shopper_id, age, annual_income_k, spending_score,
         (age - m_a) / s_a AS z_age, (annual_income_k - m_i) / s_i AS z_income, (spending_score - m_s) / s_s AS z_score
  FROM used, stats
),
assigned AS (
  SELECT center_set, shopper_id, arg_min(cluster_id, (d, cluster_id)) AS cluster_id,
         any_value(age) AS age, any_value(annual_income_k) AS annual_income_k,
         any_value(spending_score) AS spending_score,
         any_value(z_age) AS z_age, any_value(z_income) AS z_income, any_value(z_score) AS z_score
  FROM (SELECT z.*, c.center_set, c.cluster_id,
               (z.z_age - c.z_age) * (z.z_age - c.z_age) + (z.z_income - c.z_income) * (z.z_income - c.z_income)
               + (z.z_score - c.z_score) * (z.z_score - c.z_score) AS d
        FROM z, segment_centers c)
  GROUP BY center_set, shopper_id
)"""


def _fit_stats(used: DataFrame) -> dict[str, FeatureStats]:
    return fit_scaler(used, SHOPPER_FEATURES)


def _used_with_stats(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, FeatureStats]]:
    """The de-duplicated shoppers, materialized once (fitting and applying both read them), and their stats."""
    used = materialize(shoppers_used(spark, tables_dir))
    return used, _fit_stats(used)


def _scaled(used: DataFrame, stats: dict[str, FeatureStats]) -> DataFrame:
    return used.withColumns({z: z_score(F.col(f), stats[f]) for f, z in zip(SHOPPER_FEATURES, Z_COLUMNS)})


def shopper_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feature, n, mean, std) of age, annual_income_k and spending_score over the shoppers used."""
    return scaler_stats(shoppers_used(spark, tables_dir), SHOPPER_FEATURES)


SCALER_STATS_SQL = """
WITH {used}
SELECT 'age' AS feature, count(*) AS n, avg(age) AS mean, stddev_samp(age) AS std FROM used
UNION ALL SELECT 'annual_income_k', count(*), avg(annual_income_k), stddev_samp(annual_income_k) FROM used
UNION ALL SELECT 'spending_score', count(*), avg(spending_score), stddev_samp(spending_score) FROM used
""".replace("{used}", SHOPPERS_USED_SQL)


def shopper_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(shopper_id, z_age, z_income, z_score) for every shopper used."""
    used, stats = _used_with_stats(spark, tables_dir)
    return _scaled(used, stats).select("shopper_id", *Z_COLUMNS)


STANDARD_SCALE_SQL = "WITH {used} SELECT shopper_id, z_age, z_income, z_score FROM z".replace("{used}", SHOPPERS_USED_SQL)


def supplied_centers_in_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(center_set, cluster_id, age, income_k, spending_score): supplied centers back in shopper units."""
    stats = _fit_stats(shoppers_used(spark, tables_dir))
    centers = read_table(spark, tables_dir, "segment_centers")
    return centers.select(
        "center_set",
        "cluster_id",
        *[unscale(F.col(z), stats[f]).alias(u) for f, z, u in zip(SHOPPER_FEATURES, Z_COLUMNS, UNIT_COLUMNS)],
    )


INVERSE_SCALE_SQL = """
WITH {used}
SELECT center_set, cluster_id, z_age * s_a + m_a AS age, z_income * s_i + m_i AS income_k,
       z_score * s_s + m_s AS spending_score
FROM segment_centers, stats
""".replace("{used}", SHOPPERS_USED_SQL)


def _assigned_to_supplied(spark: SparkSession, tables_dir: str, used: DataFrame | None = None) -> DataFrame:
    if used is None:
        used, stats = _used_with_stats(spark, tables_dir)
    else:
        stats = _fit_stats(used)
    scaled = _scaled(used, stats)
    return assign_sets(scaled, Z_COLUMNS, center_sets(spark, tables_dir))


def supplied_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(center_set, shopper_id, cluster_id): every shopper used, nearest center of each supplied set."""
    return _assigned_to_supplied(spark, tables_dir).select("center_set", "shopper_id", "cluster_id")


KMEANS_ASSIGN_SQL = "WITH {used} SELECT center_set, shopper_id, cluster_id FROM assigned".replace(
    "{used}", SHOPPERS_USED_SQL
)


def _per_center(spark: SparkSession, tables_dir: str, aggs: list) -> DataFrame:
    assigned = _assigned_to_supplied(spark, tables_dir)
    summary = assigned.groupBy("center_set", "cluster_id").agg(F.count(F.lit(1)).alias("n"), *aggs)
    centers = read_table(spark, tables_dir, "segment_centers").select("center_set", "cluster_id")
    # Every supplied center appears, members or not; both sides hold one row per center.
    return centers.join(summary, ["center_set", "cluster_id"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def supplied_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(center_set, cluster_id, n, mean_age, mean_income_k, mean_spending_score) per supplied center."""
    out = _per_center(
        spark,
        tables_dir,
        [
            F.avg("age").alias("mean_age"),
            F.avg("annual_income_k").alias("mean_income_k"),
            F.avg("spending_score").alias("mean_spending_score"),
        ],
    )
    return out.select("center_set", "cluster_id", "n", "mean_age", "mean_income_k", "mean_spending_score")


CLUSTER_PROFILE_SQL = """
WITH {used}
SELECT c.center_set, c.cluster_id, count(a.shopper_id) AS n, avg(a.age) AS mean_age,
       avg(a.annual_income_k) AS mean_income_k, avg(a.spending_score) AS mean_spending_score
FROM segment_centers c LEFT JOIN assigned a USING (center_set, cluster_id)
GROUP BY 1, 2
""".replace("{used}", SHOPPERS_USED_SQL)


def _level(z, cutoff: float = 0.5):
    return F.when(z < -cutoff, "low").when(z > cutoff, "high").otherwise("mid")


def supplied_segment_labels(spark: SparkSession, tables_dir: str, cutoff: float = 0.5) -> DataFrame:
    """(center_set, cluster_id, n, segment_label): low, mid or high age, income and spend per center."""
    out = _per_center(spark, tables_dir, [F.avg(z).alias(f"m_{z}") for z in Z_COLUMNS])
    label = F.format_string(
        "%s age, %s income, %s spend",
        _level(F.col("m_z_age"), cutoff),
        _level(F.col("m_z_income"), cutoff),
        _level(F.col("m_z_score"), cutoff),
    )
    return out.select("center_set", "cluster_id", "n", F.when(F.col("n") > 0, label).alias("segment_label"))


SEGMENT_LABELS_SQL = """
WITH {used},
m AS (SELECT c.center_set, c.cluster_id, count(a.shopper_id) AS n, avg(a.z_age) AS za, avg(a.z_income) AS zi,
             avg(a.z_score) AS zs
      FROM segment_centers c LEFT JOIN assigned a USING (center_set, cluster_id) GROUP BY 1, 2)
SELECT center_set, cluster_id, n,
       CASE WHEN n > 0 THEN
         (CASE WHEN za < -0.5 THEN 'low' WHEN za > 0.5 THEN 'high' ELSE 'mid' END) || ' age, ' ||
         (CASE WHEN zi < -0.5 THEN 'low' WHEN zi > 0.5 THEN 'high' ELSE 'mid' END) || ' income, ' ||
         (CASE WHEN zs < -0.5 THEN 'low' WHEN zs > 0.5 THEN 'high' ELSE 'mid' END) || ' spend'
       END AS segment_label
FROM m
""".replace("{used}", SHOPPERS_USED_SQL)


def supplied_density_grid(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """(center_set, cluster_id, x_bin, y_bin, n): shoppers per supplied segment on an income x score grid."""
    used = materialize(shoppers_used(spark, tables_dir))
    assigned = _assigned_to_supplied(spark, tables_dir, used)
    r = used.agg(
        F.min("annual_income_k").alias("x0"),
        F.max("annual_income_k").alias("x1"),
        F.min("spending_score").alias("y0"),
        F.max("spending_score").alias("y1"),
    ).first()
    if r["x0"] is None:
        return assigned.select(
            "center_set", "cluster_id", F.lit(1).alias("x_bin"), F.lit(1).alias("y_bin"), F.lit(0).cast("bigint").alias("n")
        ).limit(0)
    binned = assigned.select(
        "center_set",
        "cluster_id",
        grid_bins(F.col("annual_income_k"), r["x0"], r["x1"], bins).alias("x_bin"),
        grid_bins(F.col("spending_score"), r["y0"], r["y1"], bins).alias("y_bin"),
    )
    return binned.groupBy("center_set", "cluster_id", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


DENSITY_GRID_SQL = """
WITH {used},
mm AS (SELECT min(annual_income_k) AS x0, max(annual_income_k) AS x1, min(spending_score) AS y0,
              max(spending_score) AS y1 FROM used)
SELECT center_set, cluster_id,
       CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(floor(10 * (annual_income_k - x0) / (x1 - x0)) + 1, 10) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(floor(10 * (spending_score - y0) / (y1 - y0)) + 1, 10) END AS INTEGER) AS y_bin,
       count(*) AS n
FROM assigned, mm GROUP BY ALL
""".replace("{used}", SHOPPERS_USED_SQL)


def _scaled_checkpoint(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, FeatureStats]]:
    """The scaled shoppers over rows written once to the shared folder, and their scaling statistics."""
    used, stats = _used_with_stats(spark, tables_dir)
    # Scaling is a projection over the materialized rows; k-means re-reads it cheaply.
    return _scaled(used, stats).select("shopper_id", *SHOPPER_FEATURES, *Z_COLUMNS), stats


def _solution(scaled: DataFrame, k: int, seed: int = 42) -> tuple[Centers, DataFrame]:
    centers = fit_kmeans(scaled, Z_COLUMNS, k, seed=seed, max_iter=20)
    return centers, assign(scaled, Z_COLUMNS, centers, "cluster")


def _center_rows(spark: SparkSession, k: int, centers: Centers, stats: dict[str, FeatureStats]) -> DataFrame:
    rows = [(k, i, *c) for i, c in enumerate(centers.coords)]
    df = spark.createDataFrame(rows, "k int, cluster int, z_age double, z_income double, z_score double")
    return df.withColumns(
        {u: unscale(F.col(z), stats[f]) for f, z, u in zip(SHOPPER_FEATURES, Z_COLUMNS, UNIT_COLUMNS)}
    )


def kmeans_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cluster, z_age, z_income, z_score, n): the k = 5 centers in standard units and their sizes."""
    scaled, stats = _scaled_checkpoint(spark, tables_dir)
    centers, assigned = _solution(scaled, 5)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return (
        _center_rows(spark, 5, centers, stats)
        .join(sizes, "cluster", "left")
        .select("cluster", *Z_COLUMNS, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def kmeans_five_in_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cluster, age, income_k, spending_score, n): the k = 5 centers in shopper units."""
    scaled, stats = _scaled_checkpoint(spark, tables_dir)
    centers, assigned = _solution(scaled, 5)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return (
        _center_rows(spark, 5, centers, stats)
        .join(sizes, "cluster", "left")
        .select("cluster", *UNIT_COLUMNS, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def _sweep(spark: SparkSession, tables_dir: str, ks=SWEEP_KS):
    scaled, stats = _scaled_checkpoint(spark, tables_dir)
    fitted = fit_kmeans_many(scaled, Z_COLUMNS, ks, seed=42, max_iter=20)
    solutions = {k: (c, assign(scaled, Z_COLUMNS, c, "cluster")) for k, c in fitted.items()}
    return scaled, stats, solutions


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(k, cluster, n, age, income_k, spending_score, within_ss) for k = 3 and k = 5 on one scaled table."""
    _, stats, solutions = _sweep(spark, tables_dir)
    parts = []
    for k, (centers, assigned) in solutions.items():
        summary = cluster_summary(assigned, "cluster", Z_COLUMNS, centers).select("cluster", "n", "within_ss")
        parts.append(
            _center_rows(spark, k, centers, stats)
            .join(summary, "cluster", "left")
            .select(
                "k",
                "cluster",
                F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                *UNIT_COLUMNS,
                F.coalesce("within_ss", F.lit(0.0)).alias("within_ss"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EDA_COLUMNS = ["position", "column_name", "data_type", "n_nonnull", "mean", "stddev", "min_text", "max_text"]


def shopper_eda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profile of every stored shopper column as this run's report and return it.

    Type, non-nulls, mean, sample deviation, min and max per column; the
    report folder is overwritten at the start of each run.
    """
    sink = ResultSink(spark, job_dir(spark, "shopper_eda_report", tables_dir))
    sink.start(column_profile(shoppers(spark, tables_dir)).select(*EDA_COLUMNS))
    return sink.read().select(*EDA_COLUMNS)


def write_segmentation(spark: SparkSession, tables_dir: str, out_dir: str, ks=SWEEP_KS) -> None:
    """Write assignments, centers in shopper units and per-cluster profiles for each k, replacing earlier runs."""
    _, stats, solutions = _sweep(spark, tables_dir, ks)
    assignments = None
    centers_out = None
    profiles = None
    for k, (centers, assigned) in solutions.items():
        a = assigned.select(F.lit(k).cast("int").alias("k"), "shopper_id", F.col("cluster").cast("int").alias("cluster"))
        c = _center_rows(spark, k, centers, stats).select("k", "cluster", *UNIT_COLUMNS)
        p = assigned.groupBy(F.lit(k).cast("int").alias("k"), F.col("cluster").cast("int").alias("cluster")).agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("age").alias("mean_age"),
            F.avg("annual_income_k").alias("mean_income_k"),
            F.avg("spending_score").alias("mean_spending_score"),
        )
        assignments = a if assignments is None else assignments.unionByName(a)
        centers_out = c if centers_out is None else centers_out.unionByName(c)
        profiles = p if profiles is None else profiles.unionByName(p)
    ResultSink(spark, f"{out_dir}/assignments", partition_by=["k"]).start(assignments)
    ResultSink(spark, f"{out_dir}/centers").start(centers_out)
    ResultSink(spark, f"{out_dir}/profiles").start(profiles)


def segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the k = 3 and k = 5 segmentation, write its outputs, and return (k, shopper_id, cluster)."""
    out = job_dir(spark, "shopper_segmentation", tables_dir)
    write_segmentation(spark, tables_dir, out)
    return ResultSink(spark, f"{out}/assignments").read().select("k", "shopper_id", "cluster")


def shopper_segmentation_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic segmentation workflow on shoppers for k = 3 and 5: (k, shopper_id, cluster)."""
    out = segmentation_workflow(shoppers(spark, tables_dir), "shopper_id", SHOPPER_FEATURES, SWEEP_KS)
    return out["assignments"]


def segment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(center_set, cluster_id, month, n, mean z per feature): supplied segments by shoppers' sign-up month.

    Shows how the mix of each segment shifts as new shoppers join; scaling
    and assignment are the same as for the supplied-center assignment.
    """
    used = materialize(shoppers_used(spark, tables_dir, extra=["joined_at"]))
    assigned = _assigned_to_supplied(spark, tables_dir, used)
    month = F.trunc(utc_date(F.col("joined_at")), "month").alias("month")
    return assigned.groupBy("center_set", "cluster_id", month).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(z).alias(f"mean_{z}") for z in Z_COLUMNS]
    )


SEGMENT_DRIFT_SQL = """
WITH {used},
joined AS (SELECT DISTINCT shopper_id, joined_at FROM shoppers)
SELECT a.center_set, a.cluster_id, CAST(date_trunc('month', timezone('UTC', j.joined_at)) AS DATE) AS month,
       count(*) AS n, avg(a.z_age) AS mean_z_age, avg(a.z_income) AS mean_z_income, avg(a.z_score) AS mean_z_score
FROM assigned a JOIN joined j USING (shopper_id)
GROUP BY 1, 2, 3
""".replace("{used}", SHOPPERS_USED_SQL)


def segment_counts(spark: SparkSession, tables_dir: str, ks=range(2, 11)) -> DataFrame:
    """(k, centers, within_ss, silhouette, chosen): how well each number of segments fits the shoppers.

    The number with the highest mean silhouette is chosen, the smaller one
    among equals, and every shopper's segment in that solution is written to
    the job's ``assignments``.
    """
    scaled, _ = _scaled_checkpoint(spark, tables_dir)
    scaled = materialize(scaled.select("shopper_id", *Z_COLUMNS))
    fitted = fit_settled(scaled, Z_COLUMNS, list(ks))
    quality = solution_quality(scaled, Z_COLUMNS, fitted)
    best = max(quality, key=lambda k: (quality[k][1], -k))
    sink = ResultSink(spark, f"{job_dir(spark, 'segment_counts', tables_dir)}/assignments")
    sink.start(assign(scaled, Z_COLUMNS, fitted[best]).select("shopper_id", "cluster"))
    rows = [(k, fitted[k].coords, *quality[k], k == best) for k in fitted]
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, within_ss double, silhouette double, chosen boolean")


def segment_stability(spark: SparkSession, tables_dir: str, ks=SWEEP_KS) -> DataFrame:
    """(k, centers_a, centers_b, n, agreement): segments fitted on each half of the shoppers, and how alike they group all.

    The halves follow from the shopper's id alone.  ``agreement`` is the
    adjusted Rand index: 1 for equal groupings, about 0 for unrelated ones.
    """
    scaled, _ = _scaled_checkpoint(spark, tables_dir)
    digest = F.md5(F.concat(F.lit("42:"), F.col("shopper_id").cast("string")))
    odd = F.substring(digest, 32, 1).isin(*"13579bdf")
    scaled = materialize(scaled.select("shopper_id", *Z_COLUMNS, odd.alias("odd")))
    halves = [fit_settled(scaled.where(F.col("odd") == half), Z_COLUMNS, ks) for half in (False, True)]
    rows = []
    for k in ks:
        a, b = halves[0][k], halves[1][k]
        both = assign(assign(scaled, Z_COLUMNS, a, "a"), Z_COLUMNS, b, "b").groupBy("a", "b").count()
        counts = [tuple(r) for r in both.collect()]
        rows.append((k, a.coords, b.coords, sum(n for _, _, n in counts), adjusted_rand(counts)))
    return spark.createDataFrame(rows, "k int, centers_a array<array<double>>, centers_b array<array<double>>, n bigint, agreement double")
