"""Structured Streaming jobs over the passenger, shopper, prediction-log and manifest feeds.

Every job keeps its progress in a checkpoint folder next to its output, so
a stopped job restarts where it left off; each ``run_*`` function processes
what is available and returns, and calling it again picks up new files.

Exactly-once output comes from one of three patterns:

* Spark's file sink (its metadata log lists the committed files), for
  append-only results such as segment assignments and scores.
* ``foreachBatch`` writing each micro-batch to its own ``batch=<id>``
  folder.  A replayed batch has the same id and the same input, so it
  overwrites exactly its own folder and never duplicates rows.
* ``foreachBatch`` writing a whole new version of a table that later rows
  change (``VersionedTable``), numbered like the batch.

Results that change as data arrives (counts) are either written whole each
batch (small complete aggregates) or written as per-batch deltas / latest
values that the reader combines.  Late rows are never dropped: none of
these jobs uses a watermark to discard data, and per-key state lives in
Spark's state store inside the checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import job_dir
from keelson.functions.columns import col, utc_date
from keelson.operators.clustering import assign_sets
from keelson.operators.current import latest_per_key
from keelson.operators.scaling import FeatureStats, scaler_stats, z_score
from keelson.plans.shoppers import Z_COLUMNS
from keelson.plans.survival import current_split, fit_survival_model, score
from keelson.plans.tables import SHOPPER_FEATURES, center_sets, passenger_labels, shoppers_used
from keelson.sources.manifest import PASSENGER_COLUMNS, classify_lines, quarantine_rows, typed_rows
from keelson.sources.sink import VersionedTable
from keelson.streaming.sources import read_table_feed, run_to_end


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


# Version of each stream's stateful plan.  Checkpoints only restart a plan of
# the same shape, so a job whose state layout changes gets a new version and
# with it a fresh folder, instead of failing on the old checkpoint.
STREAM_VERSIONS = {
    "stream_null_counts": 1,
    "stream_segment_assign": 1,
    "stream_model_monitoring": 2,
    "stream_boarding_counts": 2,
    "stream_survival_scoring": 2,
    "manifest_incremental_ingest": 1,
    "passenger_current_state": 2,
}


def _stream_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_dir(spark, f"{job}-v{STREAM_VERSIONS[job]}", tables_dir)


# ---- running null counts --------------------------------------------------------------


def run_null_counts(stream: DataFrame, out_dir: str) -> None:
    """Keep null counts of every column of the stream in ``out_dir/table`` (column_name, null_count).

    A global streaming aggregation holds one running count per column in the
    state store; each batch rewrites the small result table whole.
    """
    names = stream.columns
    counts = stream.agg(*[F.count_if(col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])

    def write(batch: DataFrame, batch_id: int) -> None:
        long = batch.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count"))
                        for i, c in enumerate(names)
                    ]
                )
            )
        )
        long.write.mode("overwrite").parquet(f"{out_dir}/table")

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(write), f"{out_dir}/checkpoint")


def streaming_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the passenger feed and return the running null count of every column."""
    out = _stream_dir(spark, "stream_null_counts", tables_dir)
    run_null_counts(read_table_feed(spark, tables_dir, "passengers"), out)
    return spark.read.parquet(f"{out}/table")


# ---- segment assignment ---------------------------------------------------------------


def run_segment_assign(
    stream: DataFrame, stats: dict[str, FeatureStats], centers: dict, out_dir: str
) -> None:
    """Assign arriving shoppers to the nearest supplied center of each set, once per shopper.

    Scaling statistics and centers are fitted before the stream starts and
    enter the plan as literals; repeats of a shopper are dropped with state
    keyed on shopper_id, and the file sink commits each batch exactly once.
    """
    present = None
    for c in SHOPPER_FEATURES:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present & cond
    shoppers = stream.select("shopper_id", *SHOPPER_FEATURES).where(present).dropDuplicates(["shopper_id"])
    scaled = shoppers.withColumns({z: z_score(F.col(f), stats[f]) for f, z in zip(SHOPPER_FEATURES, Z_COLUMNS)})
    assigned = assign_sets(scaled, Z_COLUMNS, centers).select("center_set", "shopper_id", "cluster_id")
    writer = assigned.writeStream.format("parquet").option("path", f"{out_dir}/table").outputMode("append")
    run_to_end(writer, f"{out_dir}/checkpoint")


def saved_scaling(spark: SparkSession, shoppers: DataFrame, path: str) -> dict[str, FeatureStats]:
    """The scaling statistics saved in ``path``; fitted and saved first if there are none.

    A restarted stream thus scales like the run before, however the table has grown.
    """
    if not _exists(spark, f"{path}/_SUCCESS"):
        scaler_stats(shoppers, SHOPPER_FEATURES).write.mode("overwrite").parquet(path)
    return {r["feature"]: FeatureStats(r["n"], r["mean"], r["std"]) for r in spark.read.parquet(path).collect()}


def streaming_segment_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit scaling on the shoppers table, then assign the streamed shoppers to the supplied centers."""
    out = _stream_dir(spark, "stream_segment_assign", tables_dir)
    stats = saved_scaling(spark, shoppers_used(spark, tables_dir), f"{out}/scaling")
    run_segment_assign(read_table_feed(spark, tables_dir, "shoppers"), stats, center_sets(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/table")


# ---- model monitoring -----------------------------------------------------------------


def run_model_monitoring(stream: DataFrame, labels: DataFrame, out_dir: str) -> None:
    """Daily confusion counts per model from a streamed prediction log.

    Repeated log_ids are dropped with state; the labels are a static table
    written once before the stream starts (see ``bucketed_labels``).  Each batch
    replaces the counts of the (model, day) groups it touched in the written table.
    """
    log = stream.dropDuplicates(["log_id"]).where(F.col("score").isNotNull())
    joined = log.join(labels, "passenger_id")
    label, pred = F.col("label"), F.col("prediction")
    counts = joined.groupBy("model_id", utc_date(F.col("scored_at")).alias("day")).agg(
        F.count_if((label == 1) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 0) & (pred == 0.0)).alias("tn"),
        F.count_if((label == 1) & (pred == 0.0)).alias("fn"),
    )

    table = VersionedTable(stream.sparkSession, f"{out_dir}/counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        def replaced(before: DataFrame | None) -> DataFrame:
            return batch if before is None else before.join(batch, ["model_id", "day"], "left_anti").unionByName(batch)

        batch = batch.persist()
        try:
            table.change(batch_id, replaced)
        finally:
            batch.unpersist()

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/checkpoint")


def read_model_monitoring(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current (model_id, day, tp, fp, tn, fn) table."""
    return VersionedTable(spark, f"{out_dir}/counts").read()


def bucketed_labels(spark: SparkSession, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write the per-passenger labels once, bucketed on passenger_id, and return the table.

    Each micro-batch joins with this table; bucketing lets Spark read it
    already hash-partitioned, so only the batch's log rows are shuffled,
    never the whole label table.  The files live in the job's folder.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "keelson_labels_" + hashlib.sha1(out_dir.encode("utf-8")).hexdigest()[:12]
    (
        labels.write.mode("overwrite")
        .bucketBy(buckets, "passenger_id")
        .sortBy("passenger_id")
        .option("path", f"{out_dir}/labels")
        .saveAsTable(name)
    )
    return spark.table(name)


def streaming_model_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the prediction log and return each model's daily confusion counts."""
    out = _stream_dir(spark, "stream_model_monitoring", tables_dir)
    labels = bucketed_labels(spark, passenger_labels(spark, tables_dir).withColumnRenamed("survived", "label"), out)
    run_model_monitoring(read_table_feed(spark, tables_dir, "prediction_log"), labels, out)
    return read_model_monitoring(spark, out)


# ---- boarding counts with late corrections ---------------------------------------------


def run_boarding_counts(stream: DataFrame, out_dir: str) -> None:
    """Keep each passenger's latest (boarding day, port, outcome) as loads stream in, late ones included.

    A streaming aggregation on passenger_id holds the latest load per passenger
    in the state store (JVM-side, no Python per key).  In update mode each
    batch emits only the passengers whose current row changed, and writes
    them to its own folder; no watermark, so a load arriving months after
    boarding still replaces the older row.
    """
    slim = stream.select(
        "passenger_id",
        "loaded_at",
        utc_date(F.col("boarded_at")).alias("day"),
        "embarked",
        "survived",
    )
    latest = slim.groupBy("passenger_id").agg(
        F.max(F.struct("loaded_at", "day", "embarked", "survived")).alias("r")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("passenger_id", "r.*").write.mode("overwrite").parquet(
            _batch_path(f"{out_dir}/changes", batch_id)
        )

    run_to_end(latest.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/checkpoint")


def read_boarding_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(day, embarked, n, n_survived) over each passenger's newest written row."""
    changes = spark.read.parquet(f"{out_dir}/changes").drop("batch")
    current = latest_per_key(changes, "passenger_id", "loaded_at")
    return current.groupBy("day", "embarked").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("survived") == 1).alias("n_survived")
    )


def streaming_boarding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the passenger feed and return passengers and survivors per boarding day and port."""
    out = _stream_dir(spark, "stream_boarding_counts", tables_dir)
    run_boarding_counts(read_table_feed(spark, tables_dir, "passengers"), out)
    return read_boarding_counts(spark, out)


# ---- survival scoring -----------------------------------------------------------------


def run_survival_scoring(stream: DataFrame, model: PipelineModel, out_dir: str) -> None:
    """Score every arriving passenger load with a trained survival pipeline (file sink, exactly once)."""
    loads = stream.dropDuplicates(["passenger_id", "loaded_at"])
    scored = score(model, loads).select(
        "passenger_id", "loaded_at", F.col("prob_1").alias("probability"), "prediction"
    )
    writer = scored.writeStream.format("parquet").option("path", f"{out_dir}/table").outputMode("append")
    run_to_end(writer, f"{out_dir}/checkpoint")


def train_stream_model(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Train the survival model on the passengers loaded so far and save it for the stream.

    A saved model stays, so that a restarted stream scores like the run before.
    """
    if not _exists(spark, f"{model_dir}/metadata/_SUCCESS"):
        train, _ = current_split(spark, tables_dir)
        _, model = fit_survival_model(train)
        model.write().overwrite().save(model_dir)


def streaming_survival_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the job's survival model, then load it and score the passenger feed as it streams in."""
    out = _stream_dir(spark, "stream_survival_scoring", tables_dir)
    train_stream_model(spark, tables_dir, f"{out}/model")
    run_survival_scoring(read_table_feed(spark, tables_dir, "passengers"), PipelineModel.load(f"{out}/model"), out)
    return spark.read.parquet(f"{out}/table")


# ---- incremental manifest ingest ------------------------------------------------------

INGESTED_COLUMNS = ["line_id", "file_name", "line_no", *PASSENGER_COLUMNS]


def run_manifest_ingest(stream: DataFrame, out_dir: str) -> None:
    """Parse streamed manifest lines; each batch appends its valid rows and its quarantined lines.

    Each batch writes only its own ``batch=<id>`` folders, so the written
    table is only ever appended to, and a replayed batch rewrites its own
    output instead of duplicating it.
    """
    classified = classify_lines(stream).where(F.col("kind") != "header").where(F.col("kind") != "blank")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            typed_rows(batch, ["line_id", "file_name", "line_no"]).write.mode("overwrite").parquet(
                _batch_path(f"{out_dir}/passengers", batch_id)
            )
            quarantine_rows(batch).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        finally:
            batch.unpersist()

    run_to_end(classified.writeStream.foreachBatch(write), f"{out_dir}/checkpoint")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/passengers").select(*INGESTED_COLUMNS)


def incremental_manifest_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the manifest lines, ingest them incrementally, and return every valid row written so far."""
    out = _stream_dir(spark, "manifest_incremental_ingest", tables_dir)
    run_manifest_ingest(read_table_feed(spark, tables_dir, "manifest_lines"), out)
    return read_ingested(spark, out)


# ---- current passenger state as upserts ------------------------------------------------


def run_current_state(stream: DataFrame, out_dir: str) -> None:
    """Apply each batch of passenger loads as upserts to the written current table.

    The table holds one row per passenger, its latest load, and how many loads
    there were.  A batch writes the version of its own number, from the version
    before and its loads, so a replayed batch counts once.
    """
    table = VersionedTable(stream.sparkSession, f"{out_dir}/current")

    def write(batch: DataFrame, batch_id: int) -> None:
        loads = latest_per_key(batch, "passenger_id", "loaded_at", "n_loads")

        def merged(before: DataFrame | None) -> DataFrame:
            both = loads if before is None else before.unionByName(loads)
            return latest_per_key(both, "passenger_id", "loaded_at", sum_columns=["n_loads"])

        table.change(batch_id, merged)

    run_to_end(stream.writeStream.foreachBatch(write), f"{out_dir}/checkpoint")


def read_current_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{out_dir}/current").read()


def streaming_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the passenger feed into the upserted current table and return it."""
    out = _stream_dir(spark, "passenger_current_state", tables_dir)
    run_current_state(read_table_feed(spark, tables_dir, "passengers"), out)
    return read_current_state(spark, out)

