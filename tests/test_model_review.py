"""Model reviews against DuckDB statements, and their operators on small tables that the tests make up."""

from __future__ import annotations

import pytest
from keelson.operators.history import as_of_join
from keelson.plans import model_review as R
from tests.compare import assert_same_rows, rows_of_spark

CASES = [
    (R.prediction_inputs, R.PREDICTION_INPUTS_SQL),
    (R.compare_models, R.MODEL_COMPARISON_SQL),
    (R.score_calibration, R.SCORE_CALIBRATION_SQL),
    (R.score_cutoffs, R.SCORE_CUTOFFS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_loads_before_at_and_after_the_event(spark):
    loads = spark.createDataFrame(
        [(1, 10, "a"), (1, 10, "a"), (1, 20, None), (1, 30, "c"), (2, 50, "d")], "id long, loaded int, v string"
    )
    events = [(100, 1, 9), (101, 1, 10), (102, 1, 19), (103, 1, 20), (103, 1, 20), (104, 1, 99), (105, 2, 49), (106, 3, 50)]
    table = spark.createDataFrame(events, "event long, id long, at int")
    found = as_of_join(table, loads, "id", "event", "at", "loaded", ["v"], "later").select("event", "loaded", "v", "later")
    assert sorted(rows_of_spark(found)) == [
        (100, None, None, 3), (101, 10, "a", 2), (102, 10, "a", 2), (103, 20, None, 1), (104, 30, "c", 0), (105, None, None, 1), (106, None, None, 0),
    ]
