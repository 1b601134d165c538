"""Streaming reads of the tables and helpers to run a stream to the end of its input.

A feed is a folder (or glob) of Parquet files that grows as new files land.
The stream takes the schema of the files already there, so no inference
runs per micro-batch, and ``max_files_per_trigger`` bounds each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from keelson.context import table_path


def feed_glob(path: str) -> str:
    """A glob matching exactly ``path``; file streams need a folder or a glob, not a single file name."""
    path = path.rstrip("/")
    head, tail = os.path.split(path)
    if not tail or any(ch in tail for ch in "*?[{"):
        return path
    return f"{head}/{tail[:-1]}[{tail[-1]}]"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, a file or a glob)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(feed_glob(path))


def read_table_feed(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, name), max_files_per_trigger)


def run_to_end(writer: DataStreamWriter, checkpoint: str, until_idle: bool = True) -> None:
    """Start the stream with its checkpoint and process everything available, then stop.

    Progress lives in the checkpoint, so a later run resumes after the last
    committed batch: nothing is lost or processed twice.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if until_idle:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
