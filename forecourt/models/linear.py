"""Generalized linear models that can be applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rint


def fit_linear_predictor(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    family: str,
    weight: Column | None = None,
    shrinkage_factors: Sequence[float] | float = 1.0,
) -> Column:
    """Fit a GLM of ``label`` on non-null ``features`` and return its linear predictor, on the link scale.

    Features are quantized to steps of 0.05 and identical rows are aggregated into one weighted row, so the
    data scanned per iteration plateaus as the input grows. Light L2 regularization handles constant or
    duplicate features. ``shrinkage_factors`` between 0 and 1 multiply the fitted coefficients, per feature.
    """
    quantized_features = array(
        *(rint(feature.cast("double") * 20) / 20 for feature in features)
    )
    weighted_df = (
        train_df.groupBy(
            label.cast("double").alias("label"), quantized_features.alias("point")
        )
        .agg(F.sum(lit(1.0) if weight is None else weight).alias("weight"))
        .select("label", "weight", array_to_vector(col("point")).alias("features"))
        .persist()
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-4, tol=1e-3, maxIter=10
    )
    try:
        model = regression.fit(weighted_df)
    finally:
        weighted_df.unpersist()
    coefficients = model.coefficients.toArray() * shrinkage_factors
    terms = (
        float(coefficient) * feature.cast("double")
        for coefficient, feature in zip(coefficients, features)
    )
    return sum(terms, lit(model.intercept))
