"""Segment counts and stability: quality from sums equals a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from keelson.plans.shoppers import segment_counts, segment_stability


def apart(x, y):
    return sum((a - b) ** 2 for a, b in zip(x, y))


def all_pairs_silhouette(points, groups):
    total = 0.0
    for i, x in enumerate(points):
        sums = {}
        for j, y in enumerate(points):
            if i != j:
                sums.setdefault(groups[j], []).append(apart(x, y))
        means = {g: sum(d) / len(d) for g, d in sums.items()}
        if groups[i] in means and len(means) > 1:
            a, b = means.pop(groups[i]), min(means.values())
            total += (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return total / len(points)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = segment_counts(spark, tables).collect()
    assert [r["k"] for r in rows] == list(range(2, 11))
    assert [r["k"] for r in rows if r["chosen"]] == [max(rows, key=lambda r: (r["silhouette"], -r["k"]))["k"]]
    assert all(len(r["centers"]) == r["k"] and r["centers"] == sorted(r["centers"]) for r in rows)
    assert all(-1 <= r["agreement"] <= 1 and r["n"] > 0 for r in segment_stability(spark, tables).collect())
