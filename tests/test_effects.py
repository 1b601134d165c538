"""Drift distances and odds ratios against plain Python on small tables that the tests make up."""

from __future__ import annotations

import math
import random
from bisect import bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators.drift import feature_drift
from keelson.operators.odds import fit_log_odds, with_odds_ratios
from keelson.plans import effects
from keelson.plans.tables import current_passengers


def known(values):
    return [v for v in values if v is not None and v == v]


def number_distance(here, there):
    here, there = sorted(known(here)), sorted(known(there))
    if not here or not there:
        return None
    return max(abs(bisect_right(here, x) / len(here) - bisect_right(there, x) / len(there)) for x in {*here, *there})


def word_distance(here, there):
    here, there = known(here), known(there)
    if not here or not there:
        return None
    return sum(abs(here.count(x) / len(here) - there.count(x) / len(there)) for x in {*here, *there}) / 2


def expected_drift(rows, reference, numbers, words):
    """{(group, feature): (n, n_missing, distance)} of rows (group, {feature: value})."""
    groups = {}
    for group, row in rows:
        groups.setdefault(group, []).append(row)
    found = {}
    for group, members in groups.items():
        for feature in [*numbers, *words]:
            here, distance = [r[feature] for r in members], number_distance if feature in numbers else word_distance
            found[group, feature] = (len(here), len(here) - len(known(here)), distance(here, [r[feature] for r in reference]))
    return found


def assert_drift(found, expected):
    got = {(r[0], r["feature"]): (r["n"], r["n_missing"], r["distance"]) for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, (n, missing, distance) in expected.items():
        assert got[key][:2] == (n, missing)
        assert got[key][2] == (None if distance is None else pytest.approx(distance, abs=1e-12)), key


def test_drift_equals_all_comparisons(spark):
    rng = random.Random(3)
    schema = "g string, a double, b int, none double, w string"

    def row(shift):
        return (rng.choice([None, math.nan, -0.0, 0.0, *(shift + rng.randrange(9) / 2 for _ in range(9))]), rng.randrange(3), None, rng.choice(["x", "y", "z ", None, "é"][shift:]))

    rows = [(f"g{g}", *row(g % 3)) for g in range(5) for _ in range(40)] + [("few", None, 2, 1.0, None), ("one", 99.0, None, None, "new")]
    reference = [("r", *row(0)) for _ in range(90)]
    names = ["a", "b", "none", "w"]
    expected = expected_drift([(g, dict(zip(names, r))) for g, *r in rows], [dict(zip(names, r)) for _, *r in reference], names[:3], names[3:])
    table, other = (spark.createDataFrame(t, schema).repartition(3) for t in (rows, reference))
    assert_drift(feature_drift(table, other, "g", names[:3], names[3:]), expected)
    assert feature_drift(table.limit(0), other, "g", names[:3], names[3:]).count() == 0
    assert feature_drift(table, other.limit(0), "g", names[:3], names[3:]).where("distance is not null").count() == 0


def newton(x, y):
    """Coefficients and standard errors of a logistic model by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        information = x.T @ (x * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(information, x.T @ (y - p))
    return w, np.sqrt(np.diag(np.linalg.inv(information)))


def test_odds_equal_newtons_method(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 4, 500), rng.normal(30, 12, 500).round(1)
    y = (rng.random(500) < 1 / (1 + np.exp(1 - a + b / 20))).astype(int)
    table = spark.createDataFrame([(int(i), float(j), int(k)) for i, j, k in zip(a, b, y)], "a int, b double, y int")
    found = with_odds_ratios(fit_log_odds(table, F.col("y"), {"a": F.col("a"), "b": F.col("b")})).collect()
    w, e = newton(np.column_stack([np.ones(500), a, b]), y)
    assert [r["term"] for r in found] == ["intercept", "a", "b"]
    for r, coefficient, error in zip(found, w, e):
        assert r["coefficient"] == pytest.approx(coefficient, rel=1e-6) and r["std_error"] == pytest.approx(error, rel=1e-6)
        assert r["odds_high"] == pytest.approx(math.exp(coefficient + 1.96 * error), rel=1e-6)


def test_survival_odds(spark, mid_dir, tmp_path):
    people = current_passengers(spark, mid_dir).toPandas()
    # One made-up port where nobody survived.
    lost = people.head(3).assign(passenger_id=[-1, -2, -3], embarked="X", survived=0)
    spark.read.parquet(f"{mid_dir}/passengers.parquet").unionByName(
        spark.createDataFrame(lost, spark.read.parquet(f"{mid_dir}/passengers.parquet").schema)
    ).write.parquet(str(tmp_path / "passengers.parquet"))
    found = {r["term"]: r for r in effects.survival_odds(spark, str(tmp_path)).collect()}
    assert found["embarked=X"]["coefficient"] is None and found["embarked=X"]["odds_high"] is None
    usual = people["embarked"].value_counts().index[0]
    filled = people.assign(embarked=people["embarked"].fillna(usual))
    for c in ("age", "fare"):
        every = np.sort([*people[c].dropna(), *lost[c].dropna()])
        filled[c] = people[c].fillna(every[(len(every) - 1) // 2])
    terms = {"intercept": 1.0 + 0 * filled["pclass"], **{c: filled[c] for c in effects.NUMBERS}}
    terms["female"] = filled["sex"].str.strip().str.lower() == "female"
    terms |= {f"embarked={p}": filled["embarked"] == p for p in sorted(set(filled["embarked"]) - {usual})}
    w, e = newton(np.column_stack([t.astype(float) for t in terms.values()]), filled["survived"].to_numpy())
    assert found.keys() == {*terms, "embarked=X"}
    for term, coefficient, error in zip(terms, w, e):
        assert found[term]["coefficient"] == pytest.approx(coefficient, rel=1e-6, abs=1e-9)
        assert found[term]["std_error"] == pytest.approx(error, rel=1e-6)
