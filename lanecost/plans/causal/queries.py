"""Difference-in-differences estimates of the effect of free shipping on item prices, with robustness checks."""

from pyspark.sql import DataFrame, SparkSession
from lanecost.operators.causal import robustness, uncertainty
from lanecost.operators.causal.fixed_effects import fit_fixed_effects
from lanecost.operators.causal.matching import estimate_matched_effect
from lanecost.plans.workspaces import fact_columns, open_workspace
from lanecost.sources.schemas import ITEM_KEY
from lanecost.sources.workspace import Workspace


def did_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect for each product category."""
    return robustness.estimate_effect_by(
        _load_facts(spark, data_dir, "product_category_name"), "product_category_name"
    )


def did_placebo_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect at placebo dates before the actual policy date."""
    return robustness.estimate_placebo_effects(_load_facts(spark, data_dir))


def did_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly price gap between treatment and control, relative to the last pre-policy month."""
    return robustness.estimate_event_study(_load_facts(spark, data_dir))


def did_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect with product, seller and month fixed effects."""
    return fit_fixed_effects(
        _load_facts(spark, data_dir, "product_id", "seller_id", reread=True)
    )


def did_matched_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect against paid-shipping items matched on propensity score."""
    facts = _load_facts(
        spark,
        data_dir,
        "order_id",
        "product_id",
        "customer_state",
        "seller_state",
        "distance_km",
    )
    return estimate_matched_effect(facts, Workspace(spark, data_dir).read("products"))


def _load_facts(
    spark: SparkSession, data_dir: str, *extra_columns: str, reread: bool = False
) -> DataFrame:
    return fact_columns(
        spark,
        data_dir,
        "price",
        "freight_value",
        "purchase_ts",
        *extra_columns,
        reread=reread
    )
