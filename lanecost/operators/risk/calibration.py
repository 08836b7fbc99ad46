"""Calibrate the scores of a model trained on balanced classes to observed positive rates."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from lanecost.functions.columns import named_columns
from lanecost.operators.risk.features import LABEL


def fit_calibration(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression that maps ``probability`` to ``calibrated``.

    Equal scores are pre-aggregated, so a very frequent score is a single weighted row in MLlib's sort.
    """
    positive_rates = holdout_df.groupBy("probability").agg(
        *named_columns(rate=f"avg({LABEL})", items="double(count(*))")
    )
    return IsotonicRegression(
        featuresCol="probability",
        labelCol="rate",
        weightCol="items",
        predictionCol="calibrated",
    ).fit(positive_rates)
