"""Helpers for using Spark ML linear models with DataFrame columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features)).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return the model's linear predictor as a column expression, to avoid building vectors when scoring."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
