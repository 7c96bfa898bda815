"""Linear models trained on the cluster and applied as plain column expressions."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join

# Minimal L2 regularization to keep fits stable with constant or collinear features.
_RIDGE = 1e-4
# The standard Huber threshold of 1.345 standard deviations, in median absolute residuals.
_HUBER_THRESHOLD_FACTOR = 2.0
_IRLS_ITERATIONS = 2


def _build_linear_predictor(
    features: Sequence[str], coefficients: Iterable[float], intercept: float
) -> Column:
    terms = (
        F.col(name) * float(coefficient)
        for name, coefficient in zip(features, coefficients)
    )
    return sum(terms, F.lit(float(intercept)))


def fit_linear_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Fit weighted least squares and return the prediction column, or 0 with no training rows.

    The normal equations are built in one aggregation, whereas MLlib would make several passes.
    """
    terms = ["1", *features, "label"]
    upper_indices = np.triu_indices(len(terms))
    moment_exprs = [
        f"SUM(weight * {terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
    ]
    weighted_df = train_df.withColumns({"label": label, "weight": F.lit(weight)})
    total_weight, *_ = sums = weighted_df.selectExpr(*moment_exprs).first()
    if not total_weight:
        return F.lit(0.0)
    moments = np.zeros((len(terms), len(terms)))
    moments[upper_indices] = moments[upper_indices[::-1]] = (
        np.array(sums) / total_weight
    )
    means = moments[0, 1:]
    covariances = moments[1:, 1:] - np.outer(means, means)
    ridge = np.diag(_RIDGE * (covariances.diagonal()[:-1] + _RIDGE))
    coefficients = np.linalg.solve(covariances[:-1, :-1] + ridge, covariances[:-1, -1])
    return _build_linear_predictor(
        features, coefficients, means[-1] - coefficients @ means[:-1]
    )


def fit_huber_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> tuple[Column, float]:
    """Fit a Huber regression and return the prediction column and the Huber threshold.

    Uses iteratively reweighted least squares (IRLS), starting from the median. The threshold
    scales with the median absolute training residual, so the fit is shift- and scale-equivariant.
    """
    q1, median, q3 = approx_quartiles(train_df, label)
    prediction = F.lit(median)
    residual_scale = (q3 - q1) / 2
    for _ in range(_IRLS_ITERATIONS):
        threshold = _HUBER_THRESHOLD_FACTOR * residual_scale or 1.0
        weight = threshold / F.greatest(F.abs(label - prediction), F.lit(threshold))
        prediction = fit_linear_regression(train_df, features, label, weight)
        _, residual_scale, _ = approx_quartiles(train_df, F.abs(label - prediction))
    return prediction, _HUBER_THRESHOLD_FACTOR * residual_scale


def approx_quartiles(df: DataFrame, column: Column) -> list[float]:
    """Return a column's three approximate quartiles over all rows, or zeros for empty input."""
    quartiles = F.percentile_approx(column.cast("double"), [0.25, 0.5, 0.75])
    return df.agg(quartiles).first()[0] or [0.0] * 3


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return P(label) as a column, or 0.5 with no training rows."""
    feature_vector = array_to_vector(F.array(*features).cast("array<double>"))
    examples_df = train_df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )
    if examples_df.isEmpty():
        return F.lit(0.5)
    model = LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(examples_df)
    return 1 / (
        1
        + F.exp(-_build_linear_predictor(features, model.coefficients, model.intercept))
    )


def with_key_effect(
    df: DataFrame, train_df: DataFrame, key: str, residual: Column, prior_rows: float
) -> DataFrame:
    """Add ``effect``: the mean training residual of the row's key, or 0 for an unseen key.

    The mean is shrunk toward 0 by ``prior_rows`` pseudo-observations. The cardinality of keys such
    as sellers and products grows with the data, so effects are stored in a table, not a vector.
    """
    effects_df = (
        train_df.withColumn("residual", residual)
        .groupBy(key)
        .agg((F.sum("residual") / (F.count("*") + prior_rows)).alias("effect"))
    )
    return lookup_join(df, effects_df, key, "left").fillna(0.0, ["effect"])
