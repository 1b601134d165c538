"""Streaming jobs: fed file by file with a stop and restart, they must end equal to the batch answer."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.functions.columns import utc_date
from keelson.operators.scaling import fit_scaler
from keelson.plans import model_quality, passengers, shoppers
from keelson.plans.tables import SHOPPER_FEATURES, center_sets, passenger_labels, shoppers_used
from keelson.streaming import feeds
from keelson.streaming.sources import read_feed
from tests.compare import rows_of_spark

N_FILES = 5


def _staged_feed(spark, tables_dir, name):
    """Split a table into N_FILES Parquet files; return (feed folder, file paths in arrival order)."""
    work = tempfile.mkdtemp(prefix="feed-")
    parts = f"{work}/parts"
    spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(N_FILES).write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    feed = f"{work}/feed"
    os.makedirs(feed)
    return work, parts, feed, files


def _run_in_two_sittings(spark, tables_dir, name, run):
    """Deliver two files, run, deliver the rest, run again from the same checkpoint."""
    work, parts, feed, files = _staged_feed(spark, tables_dir, name)
    out = f"{work}/out"
    for f in files[:2]:
        shutil.copy(f"{parts}/{f}", f"{feed}/{f}")
    run(read_feed(spark, feed, max_files_per_trigger=1), out)
    for f in files[2:]:
        shutil.copy(f"{parts}/{f}", f"{feed}/{f}")
    run(read_feed(spark, feed, max_files_per_trigger=1), out)
    return out


def _same(a, b):
    assert sorted(rows_of_spark(a), key=str) == sorted(rows_of_spark(b), key=str)


@pytest.fixture(scope="module")
def tables(odd_dir):
    return odd_dir


def test_null_counts(spark, tables):
    out = _run_in_two_sittings(spark, tables, "passengers", feeds.run_null_counts)
    _same(spark.read.parquet(f"{out}/table"), passengers.passenger_null_counts(spark, tables))


def test_segment_assign(spark, tables):
    stats = fit_scaler(shoppers_used(spark, tables), SHOPPER_FEATURES)
    centers = center_sets(spark, tables)
    out = _run_in_two_sittings(
        spark, tables, "shoppers", lambda s, o: feeds.run_segment_assign(s, stats, centers, o)
    )
    _same(spark.read.parquet(f"{out}/table"), shoppers.supplied_assignments(spark, tables))


def test_model_monitoring(spark, tables):
    labels = passenger_labels(spark, tables).withColumnRenamed("survived", "label")
    out = _run_in_two_sittings(
        spark, tables, "prediction_log", lambda s, o: feeds.run_model_monitoring(s, labels, o)
    )
    labelled = model_quality.labelled_log(spark, tables)
    label, pred = F.col("label"), F.col("prediction")
    want = labelled.groupBy("model_id", utc_date(F.col("scored_at")).alias("day")).agg(
        F.count_if((label == 1) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 0) & (pred == 0.0)).alias("tn"),
        F.count_if((label == 1) & (pred == 0.0)).alias("fn"),
    )
    _same(feeds.read_model_monitoring(spark, out), want)


def test_boarding_counts_with_late_loads(spark, tables):
    out = _run_in_two_sittings(spark, tables, "passengers", feeds.run_boarding_counts)
    cur = passengers.current_state(spark, tables)
    want = cur.groupBy(utc_date(F.col("boarded_at")).alias("day"), "embarked").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("survived") == 1).alias("n_survived")
    )
    _same(feeds.read_boarding_counts(spark, out), want)


def test_current_state_upserts(spark, tables):
    out = _run_in_two_sittings(spark, tables, "passengers", feeds.run_current_state)
    _same(feeds.read_current_state(spark, out), passengers.current_state(spark, tables))


def test_survival_scoring_covers_every_load(spark, small_dir):
    scored = feeds.streaming_survival_scoring(spark, small_dir)
    loads = spark.read.parquet(f"{small_dir}/passengers.parquet").select("passenger_id", "loaded_at").distinct()
    assert scored.count() == loads.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_model_monitoring_query_with_bucketed_labels(spark, tables):
    got = feeds.streaming_model_monitoring(spark, tables)
    labelled = model_quality.labelled_log(spark, tables)
    label, pred = F.col("label"), F.col("prediction")
    want = labelled.groupBy("model_id", utc_date(F.col("scored_at")).alias("day")).agg(
        F.count_if((label == 1) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 0) & (pred == 0.0)).alias("tn"),
        F.count_if((label == 1) & (pred == 0.0)).alias("fn"),
    )
    _same(got, want)
