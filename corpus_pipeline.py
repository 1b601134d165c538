"""From raw documents to token ids, in five stages.

Low-quality documents go first, then near-duplicates and documents that hold
benchmark text; personal data is replaced in what remains, and the result is
encoded.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import shared_root, table_path
from keelson.llm import bpe, decontamination, near_duplicates, personal_data, quality

QUALITY_KEPT = 0.7


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose quality score is below the limit, each judged by its own text.

    The scores learn from all labels.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    scores = quality.quality_scores(rows, spark.read.parquet(table_path(sf_dir, "labels")), keep=["row"], hold_out=False)
    return scores.where(F.col("score") >= QUALITY_KEPT).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.with_tokens(docs, bpe.default_vocabulary()).select("doc_id", "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", replace_personal_data),
    ("tokens", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written as Parquet and read by the next."""
    folder = f"{shared_root(spark)}/keelson/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
