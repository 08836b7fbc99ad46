"""Interpretable logistic regression risk model, used as a baseline for the boosted trees.

The L2 penalty applies equally to all indicators, however rare. MLlib's optimizer rescales them and then
needs hundreds of passes, so the model is fitted by Newton's method.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lanecost.functions.columns import double, named_columns
from lanecost.operators.linear import LOGISTIC_LOSS, fit_linear
from lanecost.operators.risk.features import LABEL, FeatureLayout, count_by_class
from lanecost.sources.tables import create_small_dataframe

# Regularisation strength: the objective is the mean logistic loss plus this times the sum of squared coefficients.
L2_PENALTY = 0.005

_SCHEMA = "position int, feature string, coefficient double, odds_ratio double"


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale columns to zero mean and unit population standard deviation. Constant columns become 0."""
    stats_exprs = {
        name: f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in columns
    }
    scaled_columns = {
        name: expr(
            f"({name} - {double(mean)}) / {double(stddev)}" if has_variance else "0D"
        )
        for name, (mean, stddev, has_variance) in df.agg(*named_columns(**stats_exprs))
        .first()
        .asDict()
        .items()
    }
    return df.withColumns(scaled_columns)


def fit_logistic(
    df: DataFrame, layout: FeatureLayout, label_col: str, penalty: float
) -> np.ndarray | None:
    """Fit an L2-regularised logistic regression. Return its weights, intercept first, or None if a class is empty."""
    negative_count, positive_count = count_by_class(df, label_col)
    if not (negative_count and positive_count):
        return None
    labelled_df = df.withColumnRenamed(label_col, "label")
    return fit_linear(
        labelled_df,
        layout,
        LOGISTIC_LOSS,
        penalty,
        intercept=math.log(positive_count / negative_count),
    )


def compute_logistic_coefficients(
    df: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return the intercept (position -1) and each feature's coefficient, or no rows if a class is empty."""
    layout = FeatureLayout.fit(df)
    weights = fit_logistic(standardize(df, layout.numeric), layout, LABEL, penalty)
    terms = (
        []
        if weights is None
        else enumerate(zip(["intercept", *layout.names], weights), -1)
    )
    return create_small_dataframe(
        df.sparkSession,
        [
            (position, name, weight, math.exp(weight))
            for position, (name, weight) in terms
        ],
        _SCHEMA,
    )
