"""Model-quality jobs against DuckDB statements of the same results."""

from __future__ import annotations

import math

import pytest

from keelson.plans import model_quality as Q
from tests.compare import assert_same_rows, rows_of_spark

CASES = [
    (Q.model_accuracy, Q.ACCURACY_SQL),
    (Q.model_weighted_precision, Q.WEIGHTED_PRECISION_SQL),
    (Q.model_weighted_recall, Q.WEIGHTED_RECALL_SQL),
    (Q.model_weighted_f1, Q.WEIGHTED_F1_SQL),
    (Q.model_roc_auc, Q.ROC_AUC_SQL),
    (Q.model_confusion_matrix, Q.CONFUSION_MATRIX_SQL),
    (Q.metrics_by_voyage, Q.METRICS_BY_VOYAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), sql, tables)


def test_report_and_sink_agree_with_single_metrics(spark, odd_dir):
    report = {(m, k): v for m, k, v in rows_of_spark(Q.metrics_long(spark, odd_dir))}
    acc = {m: a for m, _, a in rows_of_spark(Q.model_accuracy(spark, odd_dir))}
    auc = {m: a for m, a in rows_of_spark(Q.model_roc_auc(spark, odd_dir))}
    for m in acc:
        assert math.isclose(report[(m, "accuracy")], acc[m])
        assert math.isclose(report[(m, "weighted_recall")], acc[m])
        assert math.isclose(report[(m, "roc_auc")], auc[m])
    # Two runs leave exactly one copy of each row.
    Q.model_results_sink(spark, odd_dir)
    sink = rows_of_spark(Q.model_results_sink(spark, odd_dir))
    assert len(sink) == len(set((s, m, n) for s, m, n, _ in sink)) == 9 * len(acc)
    cm = {(m, a): (p0, p1) for m, a, p0, p1 in rows_of_spark(Q.model_confusion_matrix(spark, odd_dir))}
    for s, m, n, v in sink:
        if s == "confusion":
            a, p = int(n[7]), int(n[-1])
            assert v == cm[(m, a)][p]
        else:
            assert v is None or math.isclose(v, report[(m, n)])
