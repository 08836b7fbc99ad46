"""Estimate per-item freight, to cost free shipping more accurately than a global mean does.

Shipping rates scale with weight and distance, so the model is a ridge regression on log freight.
It takes two passes over the fact table, and its estimates reflect typical costs rather than being
inflated by a few expensive outliers.
"""

from datetime import date

from pyspark.sql import DataFrame

from lanecost.functions.columns import with_derived_columns, double
from lanecost.functions.timestamps import midnight
from lanecost.operators.linear import SQUARED_LOSS, fit_linear
from lanecost.operators.policy.baseline import FALLBACK_FREIGHT
from lanecost.operators.risk.features import FeatureLayout
from lanecost.sources.schemas import ITEM_KEY

# Paid shipments on or after this date are held out for evaluation.
TEST_START_DATE = date(2018, 10, 1)

_L2_PENALTY = 1e-5
_NUMERIC_FEATURES = {
    "weight": "log1p(greatest(product_weight_g, 0) / 1000)",
    "distance": "log1p(distance_km / 1000)",
    "worth": "log1p(greatest(price, 0) / 100)",
    "weight_squared": "weight * weight",
    "distance_squared": "distance * distance",
    "weight_by_distance": "weight * distance",
    "weight_unknown": "double(product_weight_g IS NULL)",
    "worth_unknown": "double(price IS NULL)",
    "within_state": "if(seller_state = customer_state, 1D, 0D)",
}
_CATEGORICAL_FEATURES = ["product_category_name", "customer_state", "seller_state"]


def estimate_freight(
    facts: DataFrame, products: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Return each fact row with its training ``role`` and its ``estimated_freight`` rounded to the cent."""
    role_expr = f"""CASE
        WHEN freight_value = 0 THEN 'free'
        WHEN freight_value IS NULL OR freight_value < 0 THEN 'unknown'
        WHEN purchase_ts >= {midnight(test_start_date)} THEN 'test'
        ELSE 'train' END"""
    output_cols = [*ITEM_KEY, "freight_value", "role"]
    facts = with_derived_columns(facts, role=role_expr)
    train_df = facts.filter("role = 'train'")
    min_freight, max_freight = train_df.selectExpr(
        "min(freight_value)", "max(freight_value)"
    ).first()
    if min_freight == max_freight:
        return with_derived_columns(
            facts.select(*output_cols),
            estimated_freight=double(min_freight or FALLBACK_FREIGHT),
        )

    layout = FeatureLayout.fit(train_df, list(_NUMERIC_FEATURES), _CATEGORICAL_FEATURES)
    features_df = with_derived_columns(
        facts.join(
            products.select("product_id", "product_weight_g"), "product_id", "left"
        ),
        **_NUMERIC_FEATURES,
    )
    labelled_df = with_derived_columns(
        features_df.filter("role = 'train'"), label="ln(freight_value)"
    )
    coefficients = fit_linear(
        labelled_df, layout, SQUARED_LOSS, _L2_PENALTY, intercept=0
    )
    predictions = layout.with_linear_score(
        layout.with_point(features_df), "log_freight", coefficients
    )
    # Clamp to the freight range seen in training, so unusual inputs cannot produce extreme estimates.
    estimate_expr = f"greatest(least(rint(exp(log_freight) * 100) / 100, {double(max_freight)}), {double(min_freight)})"
    return predictions.selectExpr(*output_cols, f"{estimate_expr} AS estimated_freight")
