"""Profiles, approximate quantiles and cleaning, checked by brute force over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from keelson.plans import passengers as P
from tests.compare import rows_of_spark
from tests.conftest import duck


def _table(tables, name="passengers"):
    return pq.read_table(f"{tables}/{name}.parquet")


def _current(tables):
    con = duck(tables)
    sql = "WITH " + P.CURRENT_PASSENGERS_SQL + " SELECT * FROM current"
    return con.sql(sql).to_arrow_table()


def _within_rank(values, v, p, eps=0.001):
    vals = np.array([x for x in values if x is not None and not math.isnan(x)])
    n = len(vals)
    assert v in set(vals.tolist())
    below = int((vals < v).sum())
    at_or_below = int((vals <= v).sum())
    assert below <= (p + eps) * n and at_or_below >= (p - eps) * n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_quartiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    t = _table(tables).to_pydict()
    got = rows_of_spark(P.age_fare_quartiles(spark, tables))
    assert len(got) == 6
    for column, p, value in got:
        _within_rank(t[column], value, p)


def test_fare_quartiles_per_class(spark, odd_dir):
    cur = _current(odd_dir).to_pydict()
    by_class = {}
    for c, f in zip(cur["pclass"], cur["fare"]):
        if f is not None:
            by_class.setdefault(c, []).append(f)
    got = rows_of_spark(P.fare_quartiles_per_class(spark, odd_dir))
    assert len(got) == 3 * len(by_class)
    for c, p, n, v in got:
        assert n == len(by_class[c])
        _within_rank(by_class[c], v, p)


def test_impute_median_and_clean_table(spark, odd_dir):
    cur = _current(odd_dir).to_pydict()
    got = dict(rows_of_spark(P.impute_median_age(spark, odd_dir)))
    missing = [pid for pid, a in zip(cur["passenger_id"], cur["age"]) if a is None or math.isnan(a)]
    assert missing
    fills = {got[pid] for pid in missing}
    assert len(fills) == 1
    m = fills.pop()
    _within_rank(cur["age"], m, 0.5)
    for pid, a in zip(cur["passenger_id"], cur["age"]):
        if a is not None and not math.isnan(a):
            assert got[pid] == round(a, 6)
    clean = P.clean_passenger_table(spark, odd_dir)
    assert clean.columns == ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
    assert clean.count() == len(cur["passenger_id"])
    assert clean.where("embarked IS NULL OR age IS NULL OR isnan(age)").count() == 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_drop_sparse_columns(spark, request, which):
    tables = request.getfixturevalue(which)
    t = _table(tables)
    n = t.num_rows
    keep = [c for c in t.column_names if t.column(c).null_count / n <= 0.7]
    got = P.drop_sparse_passenger_columns(spark, tables)
    assert got.columns == keep
    assert got.count() == n


def test_schema_profile(spark, odd_dir):
    rows = rows_of_spark(P.passenger_schema(spark, odd_dir))
    names = _table(odd_dir).column_names
    assert [r[1] for r in rows] == names
    assert [r[0] for r in rows] == list(range(1, len(names) + 1))
    assert {r[2] for r in rows} <= {"bigint", "int", "string", "double", "timestamp"}


def test_describe_and_report_against_numpy(spark, odd_dir):
    t = _table(odd_dir).to_pydict()
    desc = {r[0]: r[1:] for r in rows_of_spark(P.passenger_describe(spark, odd_dir))}
    report = {r[1]: r for r in rows_of_spark(P.eda_report(spark, odd_dir))}
    assert "boarded_at" not in desc and "boarded_at" in report
    for c in ("age", "fare", "pclass"):
        vals = [v for v in t[c] if v is not None]
        n, mean, sd, lo, hi, tlo, thi = desc[c]
        assert n == len(vals) == report[c][4]
        arr = np.array(vals, dtype=float)
        if np.isnan(arr).any():
            assert mean == "NaN" and hi == "NaN"
        else:
            assert math.isclose(mean, arr.mean(), rel_tol=1e-6)
            assert math.isclose(sd, arr.std(ddof=1), rel_tol=1e-6)
            assert hi == round(float(arr.max()), 6)
        assert tlo is None and thi is None
    tickets = [v for v in t["ticket"] if v is not None]
    digits = np.array([float(v) for v in tickets if v.isdigit()])
    n, mean, sd, lo, hi, tlo, thi = desc["ticket"]
    assert n == len(tickets) and math.isclose(mean, digits.mean(), rel_tol=1e-6)
    assert tlo == min(tickets) and thi == max(tickets) and lo is None
    sexes = [v for v in t["sex"] if v is not None]
    assert desc["sex"][1] is None and desc["sex"][5] == min(sexes)
    assert report["cabin"][3] == sum(v is None for v in t["cabin"])


def test_shopper_report_and_reruns(spark, odd_dir):
    from keelson.plans import shoppers as S

    t = _table(odd_dir, "shoppers").to_pydict()
    S.shopper_eda(spark, odd_dir)
    report = {r[1]: r for r in rows_of_spark(S.shopper_eda(spark, odd_dir))}
    assert list(report) == list(t) or sorted(report) == sorted(t)
    assert [report[c][0] for c in t] == list(range(1, len(t) + 1))
    genders = [g for g in t["gender"] if g is not None]
    assert report["gender"][3] == len(genders) and report["gender"][4] is None
    assert report["gender"][6] == min(genders) and report["gender"][7] == max(genders)
    ages = np.array([a for a in t["age"] if a is not None], dtype=float)
    assert math.isclose(report["age"][4], ages.mean(), rel_tol=1e-6)
    assert report["joined_at"][4] is None and report["joined_at"][3] == len(t["joined_at"])
    # Two runs of the passenger report leave one row per column.
    P.eda_report(spark, odd_dir)
    assert P.eda_report(spark, odd_dir).count() == len(_table(odd_dir).column_names)
