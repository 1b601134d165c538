"""Text quality scores from document statistics.

Each text is described by a few statistics: how it uses letters, capitals,
digits and symbols, and how much it repeats.  Random Fourier features turn
these into an approximation of a Gaussian kernel, on which ridge regression is
linear: every partition sums its part of the normal equations, and one small
system is solved.  Isotonic calibration turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import materialize, table_path
from keelson.llm.labelled import fold, held_out

STATISTICS = 14
_LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE, _STOP, _SYMBOL, _WIDE = range(8)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL)
    for characters, kind in (
        (range(97, 123), _LETTER), (range(65, 91), _CAPITAL), (range(48, 58), _DIGIT), (b" \t\r", _SPACE),
        (b"\n", _LINE), (b".,;:'\"()-?", _STOP), (range(128, 256), _WIDE),
    ):
        classes[list(characters)] = kind
    return classes


_CLASS = _byte_classes().astype(np.uint8)


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; of an empty one they are all zero."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * STATISTICS
    shares = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=8) / len(data)
    words, lines = data.split(), data.split(b"\n")
    count = max(len(words), 1)
    distinct = len(set(words)) / count
    marked = sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / count
    return [
        *shares.tolist(),
        np.log1p(len(data)),
        np.log1p(len(data) / count),
        distinct * np.log1p(count),
        len(set(lines)) / len(lines),
        marked,
        max(map(len, words), default=0) ** 0.5,
    ]


class QualityModel:
    """Standardization, random features, ridge weights and the calibration curve."""

    def __init__(self, mean, spread, features: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.directions = rng.normal(0, 1 / width, (STATISTICS, features))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.steps, self.levels = np.array([0.0]), np.array([0.5])

    def expanded(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * (2 / len(self.phases)) ** 0.5
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.expanded(rows) @ self.weights

    def solve(self, system: np.ndarray, ridge: float) -> np.ndarray:
        """The ridge weights of summed normal equations."""
        features = len(self.phases)
        left = system[:, :-1] + ridge * max(system[-1, -2], 1.0) * np.diag([1.0] * features + [0.0]) / features
        return np.linalg.lstsq(left, system[:, -1], rcond=None)[0]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values``: neighbours that fall are pooled into their mean."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _stacked(rows: pd.Series) -> np.ndarray:
    return np.vstack(rows.to_list()) if len(rows) else np.zeros((0, STATISTICS))


def fit_quality(
    labelled: DataFrame, features: int = 200, ridge: float = 1e-3, width: float = 3.0, seed: int = 11, key: str = "doc_id"
) -> QualityModel:
    """Fit on rows (key, ``statistics``, ``quality``).

    Every row counts for the weights and for the calibration.  To calibrate,
    each half of the rows is scored by weights that only the other half set.
    Without labelled rows every score is 0.5.
    """
    half = fold(F.concat(F.lit("c"), F.col(key)), 2).cast("int").alias("half")
    # Three passes read these rows; written once, they are joined with their labels once.
    known = materialize(labelled.where("quality is not null").select("statistics", "quality", half))
    stats = [F.col("statistics")[i] for i in range(STATISTICS)]
    scale = known.agg(F.count("*"), *map(F.avg, stats), *map(F.stddev_pop, stats)).first()
    if not scale[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), features, width, seed)
    mean, spread = np.array(scale[1 : STATISTICS + 1]), np.array(scale[STATISTICS + 1 :])
    model = QualityModel(mean, np.maximum(spread, 1e-6), features, width, seed)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, features + 1, features + 2))
        for batch in batches:
            for half, rows in batch.groupby("half"):
                x = model.expanded(_stacked(rows["statistics"]))
                totals[half] += x.T @ np.hstack([x, rows["quality"].to_numpy(float)[:, None]])
        yield pd.DataFrame({"line": np.arange(2 * (features + 1)), "sums": list(totals.reshape(-1, features + 2))})

    parts = known.mapInPandas(equations, "line int, sums array<double>")
    sums = parts.groupBy("line").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    systems = np.array([r["sums"] for r in sums.orderBy("line").collect()]).reshape(2, features + 1, features + 2)
    model.weights = model.solve(systems.sum(axis=0), ridge)
    others = np.stack([model.solve(system, ridge) for system in systems[::-1]])

    @F.pandas_udf("double")
    def raw(rows: pd.Series, half: pd.Series) -> pd.Series:
        return pd.Series((model.expanded(_stacked(rows)) * others[half.to_numpy(int)]).sum(axis=1))

    binned = known.select(F.round(raw("statistics", "half"), 2).alias("at"), "quality")
    curve = binned.groupBy("at").agg(F.avg("quality"), F.count("*")).orderBy("at").collect()
    if curve:
        at, share, count = np.array(curve, dtype=float).T
        model.steps, model.levels = at, isotonic(share, count)
    return model


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = (),
    hold_out: bool = True,
) -> DataFrame:
    """Key and quality ``score`` (0 to 1) of every row of ``docs``, with its columns named in ``keep``.

    Fitting uses a table of the texts' statistics, and so does scoring unless
    columns are kept: these are read again with the texts, not copied.  Labels
    of the held-out quarter are not read, so that the scores can be measured on
    them; without ``hold_out`` the scores learn from all labels.
    """

    @F.pandas_udf("array<double>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts])

    table = materialize(docs.select(key, described(text).alias("statistics")))
    known = (labels.where(~held_out(F.col(key))) if hold_out else labels).select(key, "quality")
    model = fit_quality(table.join(known, key), key=key)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(np.clip(model.score(_stacked(rows)), 0, 1))

    # Describes and scores in one function: two in a row would hold two Python processes, each with its texts, per task.
    @F.pandas_udf("double")
    def score_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            described_texts = np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)
            yield pd.Series(np.clip(model.score(described_texts), 0, 1))

    if keep:
        return docs.select(key, *keep, score_text(text).alias("score"))
    return table.select(key, score("statistics").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the held-out quarter marked."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scores = quality_scores(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
