"""Robustness checks for the free-shipping effect: subgroup estimates, placebo tests and an event study.

All window functions run over one row per calendar month, never over item-level rows.
"""

from datetime import date

from pyspark.sql import DataFrame

from lanecost.functions.columns import Sql, with_derived_columns
from lanecost.functions.timestamps import midnight
from lanecost.operators.causal.design import (
    CELL_KEY,
    CELLS,
    POLICY_DATE,
    arms_by_month,
    monthly_moments,
    price_moments,
    regression_rows,
    side_by_side,
)
from lanecost.operators.causal.regression import with_effect

_PERIOD_WINDOW_FRAMES = {
    "0": "UNBOUNDED PRECEDING AND 1 PRECEDING",
    "1": "CURRENT ROW AND UNBOUNDED FOLLOWING",
}


def estimate_effect_by(
    facts: DataFrame, group_column: str, policy_date: date = POLICY_DATE
) -> DataFrame:
    """Fit a separate regression for each non-null value of ``group_column``, from a single aggregation."""
    design_df = regression_rows(
        facts.filter(f"{group_column} IS NOT NULL"), policy_date
    )
    return with_effect(
        side_by_side(
            price_moments(design_df, [group_column, *CELL_KEY]), [group_column]
        )
    ).selectExpr(
        group_column,
        "n00 AS control_pre",
        "n01 AS control_post",
        "n10 AS treated_pre",
        "n11 AS treated_post",
        "effect",
        "std_error",
        "t_value",
        "p_value",
    )


def estimate_placebo_effects(
    facts: DataFrame, policy_date: date = POLICY_DATE
) -> DataFrame:
    """Estimate a placebo effect at the start of each pre-policy month, where no effect is expected."""
    monthly_df = arms_by_month(
        monthly_moments(
            facts.filter(f"price IS NOT NULL AND purchase_ts < {midnight(policy_date)}")
        )
    )
    # Center each arm before pooling months, so the variance does not lose precision at high prices.
    monthly_df = with_derived_columns(
        monthly_df, **{f"centre{arm}": f"avg(mean{arm}) OVER ()" for arm in "01"}
    )
    pooled_exprs = {
        name: expr
        for cell in CELLS
        for name, expr in _pool_monthly_moments(cell).items()
    }
    cells = with_derived_columns(
        with_derived_columns(monthly_df, **pooled_exprs),
        sse=" + ".join(f"squares{cell}" for cell in CELLS),
    )
    return with_effect(cells.filter("n00 + n10 > 0")).selectExpr(
        "date(concat(purchase_month, '-01')) AS placebo_date",
        "n10 AS treated_pre",
        "n11 AS treated_post",
        "effect",
        "std_error",
        "t_value",
    )


def _pool_monthly_moments(cell: str) -> dict[str, Sql]:
    """Build SQL that pools an arm's monthly moments into a cell, using the current month as the policy start."""
    arm, period = cell
    window = (
        f"OVER (ORDER BY purchase_month ROWS BETWEEN {_PERIOD_WINDOW_FRAMES[period]})"
    )
    centered_mean = f"(mean{arm} - centre{arm})"
    n = f"sum(n{arm}) {window}"
    centered_sum = f"sum(n{arm} * {centered_mean}) {window}"
    sum_of_squares = f"sum(squares{arm} + n{arm} * pow({centered_mean}, 2)) {window} - try_divide(pow({centered_sum}, 2), {n})"
    return {
        f"n{cell}": f"coalesce({n}, 0)",
        f"m{cell}": f"centre{arm} + try_divide({centered_sum}, {n})",
        f"squares{cell}": f"if(min(lowest{arm}) {window} < max(highest{arm}) {window}, {sum_of_squares}, 0D)",
    }


def estimate_event_study(
    facts: DataFrame, policy_date: date = POLICY_DATE
) -> DataFrame:
    """Estimate the monthly treatment-control price gap, relative to the last pre-policy month."""
    is_baseline_candidate = (
        f"gap IS NOT NULL AND purchase_month < '{policy_date:%Y-%m}'"
    )
    monthly_df = with_derived_columns(
        arms_by_month(monthly_moments(facts)),
        gap="mean1 - mean0",
        noise="try_divide(1, n0) + try_divide(1, n1)",
    )
    monthly_with_baseline = with_derived_columns(
        monthly_df,
        variance="try_divide(sum(squares0 + squares1) OVER (), sum(n0 + n1 - sign(n0) - sign(n1)) OVER ())",
        base=f"max(if({is_baseline_candidate}, struct(purchase_month, gap, noise), NULL)) OVER ()",
    )
    return monthly_with_baseline.filter("gap IS NOT NULL").selectExpr(
        "purchase_month",
        "purchase_month <=> base.purchase_month AS is_base",
        "gap",
        "gap - base.gap AS effect",
        "if(is_base, NULL, sqrt(variance * (noise + base.noise))) AS std_error",
    )
