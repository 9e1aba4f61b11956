"""Fit linear models with Spark ML and return them as column expressions, so that scoring runs in plain SQL."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from scorebook.functions.arithmetic import clamp, sigmoid

# Keeps predicted probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0


def to_probability(log_odds: Column) -> Column:
    return sigmoid(clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))


def _build_training_data(
    df: DataFrame, features: list[Column], label: Column
) -> DataFrame:
    values = array(*[feature.cast("double") for feature in features])
    return df.select(
        array_to_vector(values).alias("features"), label.cast("double").alias("label")
    )


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: list[Column]
) -> Column:
    terms = [
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features)
    ]
    return sum(terms, lit(model.intercept))


def fit_probability(
    df: DataFrame, features: list[Column], label: Column, penalty: float = 1e-4
) -> Column:
    """Fit a logistic regression and return the predicted probability of ``label``, or 0.5 if ``df`` is empty."""
    if df.isEmpty():
        return lit(0.5)
    regression = LogisticRegression(
        family="binomial", regParam=penalty, maxIter=30, tol=1e-4
    )
    return to_probability(
        _linear_score(
            regression.fit(_build_training_data(df, features, label)), features
        )
    )


def fit_quantity(
    df: DataFrame, features: list[Column], label: Column, penalty: float = 0.1
) -> Column:
    """Fit a ridge regression and return the predicted value of ``label``, or 0 if ``df`` is empty."""
    if df.isEmpty():
        return lit(0.0)
    regression = LinearRegression(solver="normal", regParam=penalty)
    return _linear_score(
        regression.fit(_build_training_data(df, features, label)), features
    )
