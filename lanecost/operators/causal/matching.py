"""Estimate the free-shipping effect by propensity score stratification.

Sellers choose which items ship free. To reduce this selection bias, items are stratified by their
estimated probability of shipping free (Rosenbaum and Rubin, 1984). The per-stratum
difference-in-differences estimates are averaged, weighted by post-policy treated item counts.
Stratification needs no pairwise matching and uses every control.
"""

from datetime import date

from pyspark.sql import DataFrame

from lanecost.functions.columns import Sql, with_derived_columns, double, named_columns
from lanecost.functions.numeric import safe_divide, total
from lanecost.operators.causal.design import (
    CELL_KEY,
    CELL_SIGN,
    POLICY_DATE,
    regression_rows,
)
from lanecost.operators.causal.uncertainty import sandwich_standard_error
from lanecost.operators.risk.features import FeatureLayout
from lanecost.operators.risk.logistic import fit_logistic
from lanecost.operators.scalars import with_scalars
from lanecost.sources.scratch import materialize

# Stratum width in standard deviations of the log odds, set to the usual matching caliper.
CALIPER = 0.2
# Just enough regularization to keep a level's log odds finite when all or none of its items shipped free.
_L2_PENALTY = 1e-4

# Exclude price, freight and payment: they are the outcome, the treatment, or depend on them.
_NUMERIC_FEATURES = {
    "log_distance": "log1p(distance_km)",
    "log_weight": "log1p(greatest(product_weight_g, 0))",
    "weight_unknown": "double(product_weight_g IS NULL)",
}
_CATEGORICAL_FEATURES = ["product_category_name", "customer_state", "seller_state"]


def with_propensity(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Return each row's order, cell and price with its ``log_odds`` of shipping free, given product and route features.

    If the category column is missing, it is looked up with the weight so that products are joined only once.
    """
    missing_columns = [
        name
        for name in ("product_category_name", "product_weight_g")
        if name not in rows.columns
    ]
    features_df = with_derived_columns(
        rows.join(
            products.select("product_id", *missing_columns), "product_id", "left"
        ),
        **_NUMERIC_FEATURES,
    )
    rows = materialize(
        features_df.select(
            "order_id", *CELL_KEY, "price", *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES
        ),
        "covariates",
    )
    layout = FeatureLayout.fit(rows, list(_NUMERIC_FEATURES), _CATEGORICAL_FEATURES)
    weights = fit_logistic(rows, layout, "treated", _L2_PENALTY)
    if weights is None:
        return with_derived_columns(rows, log_odds="0D")
    return layout.with_linear_score(layout.with_point(rows), "log_odds", weights)


def estimate_matched_effect(
    facts: DataFrame,
    products: DataFrame,
    policy_date: date = POLICY_DATE,
    caliper: float = CALIPER,
) -> DataFrame:
    """Return the ``matched`` and ``unmatched`` estimates, with standard errors clustered by order.

    ``treated_share`` is the fraction of post-policy treated items whose stratum has all four cells.
    ``imbalance`` is the remaining post-policy difference in log odds between treatment and control,
    in standard deviations.
    """
    scored_df = with_propensity(regression_rows(facts, policy_date), products)
    scored_df = materialize(
        scored_df.select("order_id", *CELL_KEY, "price", "log_odds"), "propensities"
    )
    score_stats = scored_df.agg(
        *named_columns(centre="avg(log_odds)", deviation="stddev_pop(log_odds)")
    )
    stratum_expr = f"bigint(round(score / {double(caliper)}))"
    stratified_df = with_derived_columns(
        with_scalars(scored_df, score_stats),
        score=safe_divide("log_odds - centre", "deviation"),
    ).selectExpr(
        "*",
        f"stack(2, 'unmatched', 0L, 'matched', {stratum_expr}) AS (method, stratum)",
    )
    cells = materialize(_compute_weighted_cells(stratified_df), "strata")
    return (
        _aggregate_estimates(cells)
        .join(_aggregate_order_influences(stratified_df, cells), "method", "left")
        .selectExpr(
            "method",
            "effect",
            f"{sandwich_standard_error('squares', 'orders', 'items')} AS std_error",
            "try_divide(effect, std_error) AS t_value",
            "strata",
            "treated_items",
            "treated_share",
            "imbalance",
        )
    )


def _compute_weighted_cells(rows: DataFrame) -> DataFrame:
    """Aggregate by stratum and cell. A stratum with a missing cell has no estimate, so its ``weight`` is null."""
    cells = rows.groupBy("method", "stratum", *CELL_KEY).agg(
        *named_columns(
            n="count(*)",
            mean="avg(price)",
            mean_score="avg(score)",
            targets="sum(treated * post)",
        )
    )
    stratum_window = "OVER (PARTITION BY method, stratum)"
    matched_cells = with_derived_columns(
        cells, matched=f"if(count(*) {stratum_window} = 4, targets, NULL)"
    )
    return with_derived_columns(
        matched_cells,
        weight=f"sum(matched) {stratum_window} / sum(matched) OVER (PARTITION BY method)",
    )


def _aggregate_estimates(cells: DataFrame) -> DataFrame:
    def build_contrast_sql(expr: Sql) -> Sql:
        return f"sum(weight * {CELL_SIGN} * {expr})"

    return cells.groupBy("method").agg(
        *named_columns(
            effect=build_contrast_sql("mean"),
            strata="int(count(weight) / 4)",
            treated_items=total("matched"),
            treated_share=safe_divide("sum(matched)", "sum(targets)"),
            imbalance=build_contrast_sql("post * mean_score"),
        )
    )


def _aggregate_order_influences(rows: DataFrame, cells: DataFrame) -> DataFrame:
    weighted_df = rows.join(
        cells.filter("weight IS NOT NULL"), ["method", "stratum", *CELL_KEY]
    )
    order_influences = weighted_df.groupBy("method", "order_id").agg(
        *named_columns(
            items="count(*)",
            influence=f"sum(weight * {CELL_SIGN} * (price - mean) / n)",
        )
    )
    return order_influences.groupBy("method").agg(
        *named_columns(
            orders="count(*)", items="sum(items)", squares="sum(influence * influence)"
        )
    )
