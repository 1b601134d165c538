"""Rows looked up by few keys, and which of them are shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.llm import few_keys


def test_rows_with_and_without_keys(spark):
    rows = spark.createDataFrame([(i % 50 or None, i) for i in range(1000)], "id long, n long")
    keys = spark.createDataFrame([(3,), (3,), (49,), (None,), (777,)], "key long")
    near = [r["id"] for r in few_keys.with_near_keys(rows, "id", keys).collect()]
    assert [near.count(i) for i in (3, 49, None)] == [20, 20, 20] and len(near) < 200
    left = few_keys.without_keys(rows, "id", keys)
    assert left.columns == rows.columns
    assert sorted(r["n"] for r in left.collect()) == [i for i in range(1000) if i % 50 not in (3, 49)]
    assert few_keys.without_keys(rows, "id", keys.limit(0)).count() == 1000


def test_keys_that_share_a_bit_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(few_keys, "_WORDS", 1)
    left = few_keys.without_keys(spark.range(1000), "id", spark.range(0, 1000, 10).withColumnRenamed("id", "key"))
    assert left.count() == 900 and left.where(F.col("id") % 10 == 0).count() == 0


def test_rows_to_drop_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(few_keys, "_WORDS", 1 << 10)
    reads = []
    monkeypatch.setattr(few_keys, "with_near_keys", lambda *given, near=few_keys.with_near_keys, **more: reads.append(near(*given, **more)) or reads[-1])
    rows = spark.range(20_000).withColumn("text", F.lit("long text"))
    left = few_keys.without_keys(rows, "id", spark.range(0, 20_000, 10).withColumnRenamed("id", "key"))
    assert left.count() == 18_000
    # Of the keys alone many are compared, of whole rows only those that two tables leave open.
    keys, whole = reads
    assert keys.columns == ["id"] and whole.columns == ["id", "text"]
    assert whole.where(F.col("id") % 10 == 0).count() < 200
