"""Run reports, manifest scores and versioned tables: what they hold after reruns."""

from __future__ import annotations

import math
from keelson.plans import reports


def as_dict(report):
    rows = [tuple(r) for r in report.collect()]
    found = {r[:3]: r[3] if r[3] is not None else r[4] for r in rows}
    assert len(found) == len(rows)
    return found


def test_shopper_report(spark, odd_dir):
    reports.shopper_run_report(spark, odd_dir)
    found = as_dict(reports.shopper_run_report(spark, odd_dir))
    for k in (3, 5):
        assert len({i for s, i, _ in found if s == f"centers_k{k}"}) == k
        people = {i for s, i, _ in found if s == f"sample_k{k}"}
        assert len(people) == 10 and all(0 <= found[f"sample_k{k}", i, "cluster"] < k for i in people)
        assert {n for s, _, n in found if s == f"sample_k{k}"} == {"gender", "age", "annual_income_k", "spending_score", "cluster"}
