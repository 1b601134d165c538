"""How much each term changes the odds of an outcome, and how certain that is."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.context import materialize

INTERCEPT = "intercept"
_SCHEMA = "term string, coefficient double, std_error double"


def fit_log_odds(df: DataFrame, label: Column, terms: Mapping[str, Column]) -> DataFrame:
    """(term, coefficient, std_error) of the unpenalized logistic model of a 0/1 ``label``, intercept first.

    Every fitting step is one pass that sums a matrix of terms by terms, so
    its memory depends on the terms alone.  Terms must not be combinations of
    each other, and none may separate the outcomes.
    """
    slots = [f"t{i}" for i in range(len(terms))]
    rows = df.select(label.cast("double").alias("label"), *[c.cast("double").alias(s) for s, c in zip(slots, terms.values())])
    # Equal rows are one weighted row.
    weighted = rows.groupBy("label", *slots).agg(F.count("*").cast("double").alias("weight"))
    vectors = VectorAssembler(inputCols=slots, outputCol="features").transform(materialize(weighted))
    model = GeneralizedLinearRegression(family="binomial", link="logit", weightCol="weight", tol=1e-10, maxIter=100).fit(vectors)
    errors = list(model.summary.coefficientStandardErrors)
    fitted = [(INTERCEPT, float(model.intercept), float(errors[-1]))]
    fitted += [(t, float(c), float(e)) for t, c, e in zip(terms, model.coefficients, errors)]
    return df.sparkSession.createDataFrame(fitted, _SCHEMA)


def with_odds_ratios(fitted: DataFrame) -> DataFrame:
    """Add ``odds_ratio`` and its 95% interval, ``odds_low`` to ``odds_high``."""
    c, e = F.col("coefficient"), F.col("std_error")
    return fitted.withColumns({"odds_ratio": F.exp(c), "odds_low": F.exp(c - 1.96 * e), "odds_high": F.exp(c + 1.96 * e)})
