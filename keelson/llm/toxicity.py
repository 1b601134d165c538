"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most toxic texts in a corpus carry no label, so "not labelled toxic" does not
mean clean.  The classifier is trained with the non-negative
positive-unlabelled risk: unlabelled texts count as clean, less the share that
the class prior says is toxic, and that difference is never allowed to fall
below zero, which would reward overfitting.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import table_path
from keelson.llm.labelled import held_out

SLOTS = 1 << 18
_WORD = re.compile(r"[^\W\d_]+")


def word_slots(text: str | None) -> np.ndarray:
    """The hashed distinct words of a text."""
    words = {w.encode() for w in set(_WORD.findall((text or "").lower()))}
    return np.unique(np.fromiter((zlib.crc32(w) % SLOTS for w in words), dtype=np.int64, count=len(words)))


class ToxicityModel:
    """A weight per hashed word and an intercept."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.weights[word_slots(text)].sum() + self.intercept))))


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, words: int = 256, steps: int = 400
) -> ToxicityModel:
    """Fit word weights by gradient descent on the non-negative risk with the sigmoid loss.

    That loss is bounded, so a prior that is a little off moves scores little.

    ``words`` hashed words that are most over-represented in the positive
    texts serve as features.  Without positive texts every score is 0.
    """
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(SLOTS), -50.0)
    rate_p = np.bincount(np.concatenate(positive), minlength=SLOTS) / len(positive)
    rate_u = np.bincount(np.concatenate(unlabelled), minlength=SLOTS) / len(unlabelled)
    spread = np.sqrt((rate_u + 1 / len(unlabelled)) / len(positive))
    chosen = np.argsort(-(rate_p - rate_u) / spread, kind="stable")[:words]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(words)

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(texts), words + 1), dtype=np.float32)
        rows[:, words] = 1
        for row, slots in zip(rows, texts):
            at = place[slots]
            row[at[at >= 0]] = 1
        return rows

    p, u = matrix(positive), matrix(unlabelled)
    # From zero the bounded loss may settle where nothing is toxic; the words' log-odds start it on the right side.
    telling = (rate_p - rate_u)[chosen] > 4 * spread[chosen]
    odds = np.log((rate_p[chosen] + 1e-4) / (rate_u[chosen] + 1e-4))
    w = np.append(np.where(telling, 3 * odds, 0.0), -3.0)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score_p, score_u = (1 / (1 + np.exp(-rows @ w.astype(np.float32))) for rows in (p, u))
        pull_p, pull_u = (score_p * (1 - score_p)) @ p / len(p), (score_u * (1 - score_u)) @ u / len(u)
        clean = pull_u - prior * pull_p
        gradient = clean - prior * pull_p if score_u.mean() >= prior * score_p.mean() else -clean
        gradient[:words] += 1e-4 * w[:words]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[chosen] = w[:words]
    return ToxicityModel(weights, float(w[words]))


def _about(rows: DataFrame, wanted: int, key: str) -> DataFrame:
    """About ``wanted`` of the rows, chosen by a hash of their key; all if there are fewer."""
    share = min(1.0, wanted / max(rows.count(), 1))
    return rows if share == 1 else rows.where(F.xxhash64(key) < int(share * 2**64) - 2**63)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, positives: int = 4_000, unlabelled: int = 12_000, key: str = "doc_id"
) -> ToxicityModel:
    """Learn from about ``positives`` confirmed toxic texts and ``unlabelled`` others.

    The class prior is the toxic share of the labelled rows outside the
    held-out quarter, whose labels are never read.
    """
    known = labels.where(~held_out(F.col(key)) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = _about(known.where("toxic = 1").select(key), positives, key)

    @F.udf("array<int>", useArrow=True)
    def slots(text):
        return word_slots(text).tolist()

    def gathered(rows: DataFrame) -> list[np.ndarray]:
        return [np.asarray(r[0], dtype=np.int64) for r in rows.select(slots("text")).toLocalIterator()]

    confirmed = gathered(docs.join(F.broadcast(toxic), key, "left_semi"))
    return fit_positive_unlabelled(confirmed, gathered(_about(docs, unlabelled, key)), prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, 0 to 1; a text without words gets the score of the intercept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(text))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the held-out quarter marked."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
