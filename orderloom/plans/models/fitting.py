"""Model fitting helpers whose results do not depend on partitioning, so scores are reproducible."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_CUT_OFF = date(2022, 8, 31)

# The low-order bits of a floating-point sum depend on summation order. Rounding hides the difference.
STABLE_DIGITS = 6


def deterministic_sum(value: Column) -> Column:
    """Sum a column using decimal arithmetic so the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    family: str,
    penalty: float = 1e-4,
) -> Column:
    """Fit a generalised linear model in a few iterations and return its linear predictor as a column."""
    assembled = df.select(
        label_col,
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
    )
    model = GeneralizedLinearRegression(
        family=family, labelCol=label_col, regParam=penalty, tol=1e-3
    ).fit(assembled)
    terms = (
        round(float(weight), STABLE_DIGITS) * feature
        for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(round(model.intercept, STABLE_DIGITS)))


def fit_probability(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Return P(label = 1) from a logistic regression, or the smoothed base rate if either class is absent."""
    count, positives = df.agg(F.count("*"), F.count_if(F.col(label_col) == 1)).first()
    if 0 < positives < count:
        log_odds = fit_linear(df, features, label_col, "binomial", penalty=1 / count)
    else:
        log_odds = F.lit(math.log((positives + 1) / (count - positives + 1)))
    return 1 / (1 + F.exp(-log_odds))
