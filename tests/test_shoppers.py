"""Shopper segmentation jobs: DuckDB checks for supplied centers, invariants for fitted k-means."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keelson.plans import shoppers as S
from keelson.plans.tables import shoppers_used
from tests.compare import assert_same_rows, rows_of_spark

CASES = [
    (S.shopper_scaler_stats, S.SCALER_STATS_SQL),
    (S.shopper_z_scores, S.STANDARD_SCALE_SQL),
    (S.supplied_centers_in_units, S.INVERSE_SCALE_SQL),
    (S.supplied_assignments, S.KMEANS_ASSIGN_SQL),
    (S.supplied_profile, S.CLUSTER_PROFILE_SQL),
    (S.supplied_segment_labels, S.SEGMENT_LABELS_SQL),
    (S.supplied_density_grid, S.DENSITY_GRID_SQL),
    (S.segment_drift, S.SEGMENT_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def _check_solution(spark, tables, k, centers_z):
    """Every used shopper is nearest its own center and each center sits near its members' mean."""
    used = shoppers_used(spark, tables)
    z = S.shopper_z_scores(spark, tables)
    pts = z.collect()
    members = {i: [] for i in range(k)}
    for r in pts:
        p = (r["z_age"], r["z_income"], r["z_score"])
        d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers_z]
        members[min(range(k), key=lambda i: (d[i], i))].append(p)
    for i, c in enumerate(centers_z):
        assert members[i], f"cluster {i} is empty"
        for j in range(3):
            mean = sum(m[j] for m in members[i]) / len(members[i])
            assert abs(mean - c[j]) <= 0.05
    return members, used.count()


def test_kmeans_five_invariants(spark, small_dir):
    rows = rows_of_spark(S.kmeans_five(spark, small_dir).orderBy("cluster"))
    assert [r[0] for r in rows] == list(range(5))
    centers = [r[1:4] for r in rows]
    assert centers == sorted(centers)
    members, n_used = _check_solution(spark, small_dir, 5, centers)
    assert sum(r[4] for r in rows) == n_used
    assert [len(members[i]) for i in range(5)] == [r[4] for r in rows]


def test_sweep_and_units_agree(spark, small_dir):
    sweep = {(k, c): (n, a, i, s, w) for k, c, n, a, i, s, w in rows_of_spark(S.kmeans_sweep(spark, small_dir))}
    assert sorted({k for k, _ in sweep}) == [3, 5]
    units = rows_of_spark(S.kmeans_five_in_units(spark, small_dir))
    for c, a, i, s, n in units:
        got = sweep[(5, c)]
        assert got[0] == n
        assert math.isclose(got[1], a) and math.isclose(got[2], i) and math.isclose(got[3], s)
        assert got[4] >= 0.0


def test_segmentation_job_writes_one_copy(spark, small_dir):
    S.segmentation_job(spark, small_dir)
    out = S.segmentation_job(spark, small_dir)
    n_used = shoppers_used(spark, small_dir).count()
    counts = {r["k"]: r["n"] for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {3: n_used, 5: n_used}
    assert out.select("k", "shopper_id").distinct().count() == 2 * n_used
