"""Record versions, derived features and forest tuning on small tables that the tests make up."""

from __future__ import annotations

import pytest

from keelson.operators.history import version_history
from keelson.plans import passengers as P
from tests.compare import assert_same_rows, rows_of_spark

NAN = float("nan")


def test_versions_follow_changes(spark):
    loads = [
        (1, 10, "a", 1.0), (1, 20, "a", 1.0), (1, 20, "a", 1.0), (1, 30, "b", None), (1, 40, "a", 1.0),
        (2, 5, None, NAN), (2, 6, None, NAN), (2, 7, None, None), (3, 1, "x", 0.0), (3, 2, "x", -0.0),
    ]
    table = spark.createDataFrame(loads, "id long, at int, v string, w double").repartition(4)
    found = version_history(table, "id", "at").select("id", "version", "valid_from", "valid_to", "n_loads", "changed", "v", "w")
    assert sorted(rows_of_spark(found)) == [
        (1, 1, 10, 30, 2, (), "a", 1.0), (1, 2, 30, 40, 1, ("v", "w"), "b", None), (1, 3, 40, None, 1, ("v", "w"), "a", 1.0),
        (2, 1, 5, 7, 2, (), None, "NaN"), (2, 2, 7, None, 1, ("w",), None, None), (3, 1, 1, None, 2, (), "x", 0.0),
    ]


def test_history_is_replaced_by_a_rerun(spark, odd_dir):
    first = sorted(map(str, P.change_history(spark, odd_dir).collect()))
    assert sorted(map(str, P.change_history(spark, odd_dir).collect())) == first


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_derived_features_match_duckdb(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(P.derived_features(spark, tables), P.DERIVED_FEATURES_SQL, tables)
