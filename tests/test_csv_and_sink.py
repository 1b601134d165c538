"""CSV reading and the result sink, on small files the tests write."""

from __future__ import annotations

import tempfile

from keelson.sources.csv import csv_scan


def test_doubled_quotes_and_empty_fields(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows for the test: a quoted name with a comma and doubled quotes, an empty age.
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as fh:
        fh.write('Id,Name,Age\n1,"A, B (""C"")",22.5\n2,Plain,\n')
    rows = csv_scan(spark, folder).orderBy("Id").collect()
    assert [tuple(r) for r in rows] == [(1, 'A, B ("C")', 22.5), (2, "Plain", None)]
    raw = csv_scan(spark, folder, escape="\\").orderBy("Id").collect()
    assert raw[0]["Name"] != 'A, B ("C")'
    typed = csv_scan(spark, folder, schema="Id long, Name string, Age double").orderBy("Id").collect()
    assert typed[1]["Age"] is None
