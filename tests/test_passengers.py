"""Passenger jobs against DuckDB statements of the same results, on two table sets."""

from __future__ import annotations

import pytest

from keelson.plans import passengers as P
from tests.compare import assert_same_rows

CASES = [
    (P.select_columns, P.SELECT_COLUMNS_SQL),
    (P.drop_columns, P.DROP_COLUMNS_SQL),
    (P.filter_known_port, P.FILTER_KNOWN_PORT_SQL),
    (P.impute_mode_port, P.IMPUTE_MODE_PORT_SQL),
    (P.fill_age_fare_zero, P.FILL_AGE_FARE_ZERO_SQL),
    (P.fare_ranking, P.FARE_RANKING_SQL),
    (P.top_fares, P.TOP_FARES_SQL),
    (P.current_state, P.CURRENT_STATE_SQL),
    (P.passenger_null_counts, P.NULL_COUNTS_SQL),
    (P.numeric_medians, P.NUMERIC_MEDIANS_SQL),
    (P.port_and_sex_counts, P.VALUE_COUNTS_SQL),
    (P.categorical_modes, P.COLUMN_MODES_SQL),
    (P.class_by_outcome, P.PIVOT_COUNTS_SQL),
    (P.survival_by_class_and_sex, P.SURVIVAL_RATE_SQL),
    (P.voyage_summary, P.VOYAGE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)
