"""Survival jobs: DuckDB checks for the split and fitted values, brute force for vectors, forest laws."""

from __future__ import annotations

import math

import pytest
from keelson.plans import survival as V
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck

CASES = [
    (V.passenger_split, V.TRAIN_TEST_SPLIT_SQL),
    (V.training_fill_values, V.FIT_FILL_VALUES_SQL),
    (V.training_category_index, V.STRING_INDEX_SQL),
    (V.numeric_vectors, V.VECTOR_ASSEMBLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def _current(tables):
    con = duck(tables)
    rows = con.execute(
        V.TRAIN_PASSENGERS_SQL.join(["WITH ", " SELECT passenger_id, pclass, age, sibsp, parch, fare, sex, embarked, is_test FROM split"])
    ).fetchall()
    return rows


def test_feature_vectors_brute_force(spark, odd_dir):
    rows = _current(odd_dir)
    train = [r for r in rows if not r[-1]]
    test = [r for r in rows if r[-1]]

    def lower_median(vals):
        vals = sorted(v for v in vals if v is not None and not math.isnan(v))
        return vals[(len(vals) + 1) // 2 - 1]

    age_m, fare_m = lower_median([r[2] for r in train]), lower_median([r[5] for r in train])
    from collections import Counter

    ports = Counter(r[7] for r in train if r[7] is not None)
    mode = sorted(ports.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    sexes = [k for k, _ in sorted(Counter(r[6] for r in train if r[6] is not None).items(), key=lambda kv: (-kv[1], kv[0]))]
    filled_ports = Counter((r[7] if r[7] is not None else mode) for r in train)
    port_cats = [k for k, _ in sorted(filled_ports.items(), key=lambda kv: (-kv[1], kv[0]))]
    want = {}
    for pid, pclass, age, sibsp, parch, fare, sex, port, _ in test:
        age = age_m if age is None or math.isnan(age) else age
        fare = fare_m if fare is None or math.isnan(fare) else fare
        port = mode if port is None else port
        vec = [float(pclass), age, float(sibsp), float(parch), fare]
        vec += [1.0 if sex == s else 0.0 for s in sexes]
        vec += [1.0 if port == p else 0.0 for p in port_cats]
        want[pid] = tuple(vec)
    got = {pid: tuple(v) for pid, v in rows_of_spark(V.held_out_feature_vectors(spark, odd_dir))}
    assert got == want
    names = [n for _, n in sorted(rows_of_spark(V.feature_slot_names(spark, odd_dir)))]
    assert names == V.NUMERIC + [f"sex={s}" for s in sexes] + [f"embarked={p}" for p in port_cats]


def test_one_hot_brute_force(spark, odd_dir):
    con = duck(odd_dir)
    rows = con.execute(
        V.TRAIN_PASSENGERS_SQL.join(["WITH ", " SELECT passenger_id, embarked FROM current WHERE embarked IS NOT NULL"])
    ).fetchall()
    from collections import Counter

    cats = [k for k, _ in sorted(Counter(e for _, e in rows).items(), key=lambda kv: (-kv[1], kv[0]))]
    got = {r[0]: r[1:] for r in rows_of_spark(V.port_one_hot(spark, odd_dir))}
    assert set(got) == {p for p, _ in rows}
    for pid, e in rows:
        i = cats.index(e)
        assert got[pid] == (e, float(i), tuple(1.0 if j == i else 0.0 for j in range(len(cats) - 1)))


def test_forest_laws(spark, mid_dir):
    shapes = rows_of_spark(V.forest_tree_shapes(spark, mid_dir))
    assert sorted(t for t, _, _ in shapes) == list(range(100))
    assert all(0 <= d <= 5 and n % 2 == 1 and n <= 63 for _, d, n in shapes)
    preds = rows_of_spark(V.held_out_predictions(spark, mid_dir))
    assert preds
    correct = 0
    for _, survived, p0, p1, pred in preds:
        assert 0.0 <= p0 <= 1.0 and 0.0 <= p1 <= 1.0 and math.isclose(p0 + p1, 1.0)
        assert pred == (1.0 if p1 > p0 else 0.0)
        correct += pred == survived
    majority = max(sum(r[1] for r in preds), len(preds) - sum(r[1] for r in preds)) / len(preds)
    assert correct / len(preds) > majority
    imp = rows_of_spark(V.ranked_importances(spark, mid_dir))
    assert math.isclose(sum(r[2] for r in imp), 1.0, abs_tol=1e-4)
    assert sorted(r[3] for r in imp) == list(range(1, len(imp) + 1))
    sex = sum(r[2] for r in imp if r[1].startswith("sex="))
    assert all(sex > r[2] for r in imp if not r[1].startswith("sex="))


def test_survival_job_outputs(spark, small_dir):
    V.survival_job(spark, small_dir)
    out = V.survival_job(spark, small_dir)
    n_test = V.current_split(spark, small_dir)[1].count()
    assert out.count() == n_test == out.select("passenger_id").distinct().count()
    assert out.columns == ["passenger_id", "survived", "probability", "prediction"]


def test_saved_pipeline_matches_fitted_vectors(spark, odd_dir):
    a = {r[0]: tuple(r[1]) for r in rows_of_spark(V.saved_pipeline_features(spark, odd_dir))}
    b = {r[0]: tuple(r[1]) for r in rows_of_spark(V.held_out_feature_vectors(spark, odd_dir))}
    assert a == b and a
