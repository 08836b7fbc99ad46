"""Predicted classes, risk tiers, feature attributions and the order worklist, derived from probabilities."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanecost.functions.columns import (
    Sql,
    with_derived_columns,
    double,
    comma_separated,
    named_columns,
)
from lanecost.operators.facts import IS_CANCELLED

# Probability thresholds, in percent, above which an item is MEDIUM risk, HIGH risk and predicted to fail.
MEDIUM_PCT, HIGH_PCT, CLASS_PCT = CUTOFFS_PCT = (7, 15, 50)
TIERS = ("LOW", "MEDIUM", "HIGH")

IS_OPEN = (
    f"delivered_ts IS NULL AND NOT {IS_CANCELLED} AND NOT order_status <=> 'delivered'"
)

# A function that adds ``probability`` to a DataFrame of features, such as ``RiskModel.score``.
Scorer = Callable[[DataFrame], DataFrame]


class Baseline(NamedTuple):
    """A feature's reference value in a typical shipment, with its display label."""

    feature: str
    value: float
    label: str


# Feature values of the typical shipment used as the reference for attribution.
BASELINES = (
    Baseline("distance_km", 150, "Distance (km)"),
    Baseline("price", 80, "Product Price (BRL)"),
    Baseline("freight_value", 15, "Freight Value (BRL)"),
    Baseline("payment_installments", 1, "Payment Installments"),
)


def risk_tier(probability: Sql) -> Sql:
    """Build a SQL expression that maps a probability to ``HIGH``, ``MEDIUM`` or ``LOW``, preserving nulls."""
    return f"""CASE
        WHEN {probability} > {HIGH_PCT} / 100 THEN 'HIGH'
        WHEN {probability} > {MEDIUM_PCT} / 100 THEN 'MEDIUM'
        WHEN {probability} IS NOT NULL THEN 'LOW' END"""


def with_decisions(scored: DataFrame) -> DataFrame:
    """Add the ``predicted`` class and the ``risk_tier``."""
    return with_derived_columns(
        scored,
        predicted=f"int(probability > {CLASS_PCT} / 100)",
        risk_tier=risk_tier("probability"),
    )


def with_factors(
    df: DataFrame, scorer: Scorer, baselines: Sequence[Baseline] = BASELINES
) -> DataFrame:
    """Add ``probability`` and a ``factors`` array sorted by descending absolute change, then feature name.

    A factor's ``change`` is the actual probability minus the probability with only that feature set
    to its baseline. All counterfactuals are scored within the same row to avoid a shuffle.
    """
    columns = df.columns
    for feature, value, _ in baselines:
        counterfactual = df.withColumns({"_actual": col(feature), feature: lit(value)})
        df = (
            scorer(counterfactual)
            .drop(feature)
            .withColumnsRenamed({"_actual": feature, "probability": f"_at_{feature}"})
        )
    factors = [
        f"""struct(-abs(probability - _at_{feature}) AS weakness, '{feature}' AS feature, '{label}' AS label,
            double({feature}) AS feature_value, {double(value)} AS baseline, probability - _at_{feature} AS change)"""
        for feature, value, label in baselines
    ]
    return scorer(df).selectExpr(
        *columns,
        "probability",
        f"sort_array(array({comma_separated(factors)})) AS factors",
    )


def rank_factors(
    df: DataFrame, key_columns: Sequence[str], factor_count: int = len(BASELINES)
) -> DataFrame:
    """Explode the top factors from ``with_factors`` into one row per key and ``factor_rank``."""
    factors = df.selectExpr(
        *key_columns,
        "probability",
        f"posexplode(slice(factors, 1, {factor_count})) AS (index, factor)",
    )
    return factors.selectExpr(
        *key_columns,
        "factor.feature",
        "factor.label",
        "factor.feature_value",
        "factor.baseline",
        "probability",
        "factor.change",
        "if(factor.change > 0, 'increased', 'decreased') AS direction",
        "index + 1 AS factor_rank",
    )


def build_order_worklist(scored_items: DataFrame) -> DataFrame:
    """Aggregate to one row per order, scored by its riskiest item. Ties go to the lowest ``order_item_id``."""
    return scored_items.groupBy("order_id").agg(
        *named_columns(
            item_count="count(*)",
            freight_total="sum(freight_value)",
            probability="max(probability)",
            riskiest_item_id="max_by(order_item_id, struct(probability, ~order_item_id))",
            risk_tier=risk_tier("max(probability)"),
        )
    )
