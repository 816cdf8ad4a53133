"""Linear model helpers with the defaults shared by all forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, explode, lit

from heliospark.functions.values import zero_if_null

LinearModel = GeneralizedLinearRegressionModel

# Each family's prior: the labels of two pseudo-observations whose features are all zero.
_PRIOR_LABELS = {"gaussian": [0.5, 1.5], "binomial": [0.0, 1.0]}


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble centred features into a vector, imputing nulls with 0, their typical value."""
    return array_to_vector(
        array(*(zero_if_null(feature.cast("double")) for feature in features))
    )


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> LinearModel:
    """Fit a weighted least-squares regression for a label that is about 1 on a typical day."""
    return _fit_glm(examples, features, label, weight, "gaussian")


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> LinearModel:
    """Fit a logistic regression for a binary label."""
    return _fit_glm(examples, features, label.cast("double"), lit(1.0), "binomial")


def predict(model: LinearModel, features: Sequence[Column]) -> Column:
    """Return the prediction as a column expression that Spark compiles with the rest of the query."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    score = sum(
        (
            coefficient * zero_if_null(feature.cast("double"))
            for coefficient, feature in terms
        ),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-score)) if model.getFamily() == "binomial" else score


def _fit_glm(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    family: str,
) -> LinearModel:
    """Fit a GLM with a weak prior, which keeps it well defined for empty or single-class input."""
    observed = examples.select(feature_vector(features), label, weight)
    prior = examples.sparkSession.range(0, 1, numPartitions=1).select(
        feature_vector([lit(0)] * len(features)),
        explode(lit(_PRIOR_LABELS[family])),
        lit(1.0),
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3
    )
    return estimator.fit(observed.union(prior).toDF("features", "label", "weight"))
