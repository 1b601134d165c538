"""Edge cases on tiny made-up tables: medians, modes, NaN, encodings, scaling, metrics."""

from __future__ import annotations

import math
from keelson.operators.features import category_index, fit_categories, one_hot
from keelson.operators.profile import column_modes, describe_stats, null_counts
from keelson.operators.quantiles import exact_lower_quantiles
from keelson.operators.scaling import fit_scaler, unscale, z_score
from keelson.operators.ordering import rank_rows
from pyspark.sql import functions as F


def test_mixed_text_describe(spark):
    df = spark.createDataFrame([("10",), ("x",), ("30",)], "t string")
    (row,) = describe_stats(df).collect()
    assert row["n"] == 3 and row["mean"] == 20.0 and math.isclose(row["stddev"], 14.1421356, rel_tol=1e-6)
    assert row["min_text"] == "10" and row["max_text"] == "x"


def test_even_median_nan_and_empty(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, None), (2.0, float("nan"), None), (3.0, float("nan"), None), (4.0, None, None), (None, None, None)],
        "a double, b double, c double",
    )
    got = {r[0]: (r[1], r[2]) for r in exact_lower_quantiles(df, ["a", "b", "c"], 0.5).collect()}
    assert got == {"a": (4, 2.0), "b": (1, 1.0), "c": (0, None)}
    nulls = {r[0]: r[1] for r in null_counts(df).collect()}
    assert nulls["b"] == 2 and nulls["a"] == 1


def test_exact_quantiles_of_any_size(spark):
    import random

    rnd = random.Random(4)
    kinds = {
        "mixed": lambda: rnd.choice([-1, 1]) * 10.0 ** rnd.randint(-320, 308) * rnd.random(),
        "close": lambda: 1.0 + rnd.randint(0, 40) * 2.0**-52,
        "whole": lambda: float(rnd.randint(-5, 90)),
        "ends": lambda: rnd.choice([float("-inf"), float("inf"), 0.0, -0.0, 1.7e308, -1.7e308]),
    }
    columns = {k: [make() for _ in range(501)] for k, make in kinds.items()}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{k} double" for k in kinds)).repartition(3)
    for p in (0.0, 0.25, 0.5, 0.999, 1.0):
        got = {r["column_name"]: r["value"] for r in exact_lower_quantiles(df, list(kinds), p).collect()}
        assert got == {k: sorted(v)[max(math.ceil(p * 501), 1) - 1] for k, v in columns.items()}


def test_tied_mode(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,)], "v string")
    (row,) = column_modes(df, ["v"]).collect()
    assert (row["mode"], row["n"]) == ("a", 1)


def test_index_and_one_hot(spark):
    df = spark.createDataFrame([("z",), ("z",), ("c",), ("b",)], "v string")
    assert fit_categories(df, ["v"]) == {"v": ["z", "b", "c"]}
    idx = {r["category"]: r["category_index"] for r in category_index(df, ["v"]).collect()}
    assert idx == {"z": 0.0, "b": 1.0, "c": 2.0}
    probe = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (None,)], "i double")
    out = {r[0]: list(r[1]) for r in probe.select("i", one_hot(F.col("i"), 2)).collect()}
    assert out == {0.0: [1.0, 0.0], 1.0: [0.0, 1.0], 2.0: [0.0, 0.0], None: [0.0, 0.0]}


def test_constant_feature_scaling_round_trip(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "x int, y int")
    stats = fit_scaler(df, ["x", "y"])
    z = df.select(z_score(F.col("x"), stats["x"]).alias("zx"), z_score(F.col("y"), stats["y"]).alias("zy"))
    assert sorted(tuple(r) for r in z.collect()) == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    back = z.select(unscale(F.col("zx"), stats["x"]).alias("x")).collect()
    assert sorted(r["x"] for r in back) == [1.0, 2.0, 3.0]


def test_rank_rows_is_gapless_across_partitions(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 101).repartition(7)
    ranked = rank_rows(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    want = sorted(((-r["v"], r["id"]) for r in ranked))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [(-r["v"], r["id"]) for r in got] == want
