"""Fit linear models with MLlib and evaluate them as native column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, greatest, least, lit

# Regularisation keeps the fit well-defined when features are constant or collinear.
L2_PENALTY = 1e-3
# Exponents within this bound neither overflow a double nor underflow to zero.
_MAX_EXPONENT = 700.0


def fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column | None:
    """Fit ``estimator`` and return its intercept plus the weighted ``features`` as a column.

    Return ``None`` if ``train_df`` is empty. ``train_df`` must have a ``weight`` column, which
    allows rows with identical inputs to be pre-aggregated.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    examples = train_df.select(
        feature_vector.alias("features"), label.cast("double").alias("label"), "weight"
    )
    if examples.isEmpty():
        return None
    model = estimator.setWeightCol("weight").fit(examples)
    terms = (
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def bounded_exp(exponent: Column) -> Column:
    """Return the exponential, clamping ``exponent`` so that the result is positive and finite."""
    return exp(greatest(least(exponent, lit(_MAX_EXPONENT)), lit(-_MAX_EXPONENT)))
