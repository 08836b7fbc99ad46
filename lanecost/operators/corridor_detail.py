"""Corridor drill-downs: top sellers, monthly trends, subtotals, quantiles and distinct counts.

Each starts with an aggregation. Spark runs a partial aggregation in every task before the shuffle,
so a heavily skewed corridor shuffles no more data than a small one.
"""

from pyspark.sql import DataFrame

from lanecost.functions.columns import (
    with_derived_columns,
    comma_separated,
    named_columns,
)
from lanecost.functions.numeric import total
from lanecost.functions.timestamps import month_label, month_number, month_start
from lanecost.operators.corridors import HAS_CORRIDOR_KEY, MIN_ITEMS
from lanecost.sources.schemas import CORRIDOR_KEY

_CORRIDOR_WINDOW = f"PARTITION BY {comma_separated(CORRIDOR_KEY)}"

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# HyperLogLog sketches with 2**14 buckets estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def get_top_sellers_by_cost(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` sellers by total cost to serve in each corridor."""
    seller_stats = facts.groupBy(*CORRIDOR_KEY, "seller_id").agg(
        *named_columns(
            item_count="count(*)",
            total_cost=total("cost_to_serve"),
            avg_distance_km="avg(distance_km)",
            problem_rate="avg(is_problem_order)",
        )
    )
    rank_expr = f"row_number() OVER ({_CORRIDOR_WINDOW} ORDER BY round(total_cost, 4) DESC, seller_id)"
    top_sellers = with_derived_columns(seller_stats, seller_rank=rank_expr).filter(
        f"seller_rank <= {top_n}"
    )
    # Computing corridor totals outside the window lets each task apply the top-N limit before
    # the shuffle, so no task has to sort every seller in a large corridor.
    corridor_costs = facts.groupBy(*CORRIDOR_KEY).agg(
        *named_columns(corridor_cost=total("cost_to_serve"))
    )
    return top_sellers.join(corridor_costs, CORRIDOR_KEY).selectExpr(
        *CORRIDOR_KEY,
        "seller_rank",
        "seller_id",
        "item_count",
        "total_cost",
        "try_divide(total_cost, corridor_cost) AS cost_share",
        "avg_distance_km",
        "problem_rate",
    )


def compute_monthly_trend(facts: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Compute each corridor's monthly cost ratio, with previous-month and trailing three-month averages."""
    monthly_df = (
        with_derived_columns(
            facts.filter(HAS_CORRIDOR_KEY), month=month_start("purchase_ts")
        )
        .groupBy(*CORRIDOR_KEY, "month")
        .agg(
            *named_columns(
                item_count="count(*)",
                ratio_sum="sum(cost_pct_of_order)",
                ratio_count="count(cost_pct_of_order)",
                problem_rate="avg(is_problem_order)",
            )
        )
    )

    def build_mean_ratio_sql(frame: str) -> str:
        window = (
            f"OVER ({_CORRIDOR_WINDOW} ORDER BY month_number RANGE BETWEEN {frame})"
        )
        return f"try_divide(sum(ratio_sum) {window}, sum(ratio_count) {window})"

    trend = with_derived_columns(
        with_derived_columns(monthly_df, month_number=month_number("month")),
        corridor_items=f"sum(item_count) OVER ({_CORRIDOR_WINDOW})",
        previous_cost_pct=build_mean_ratio_sql("1 PRECEDING AND 1 PRECEDING"),
        trailing_cost_pct=build_mean_ratio_sql("2 PRECEDING AND CURRENT ROW"),
    )
    # Items with a null purchase timestamp count towards min_items but produce no output row.
    return trend.filter(
        f"month IS NOT NULL AND corridor_items >= {min_items}"
    ).selectExpr(
        *CORRIDOR_KEY,
        f"{month_label('month')} AS purchase_month",
        "item_count",
        "try_divide(ratio_sum, ratio_count) AS avg_cost_pct",
        "problem_rate",
        "previous_cost_pct",
        "trailing_cost_pct",
    )


def compute_cost_subtotals(facts: DataFrame) -> DataFrame:
    """Sum revenue and costs by corridor, category, state and overall. ``cost_ratio`` is a ratio of sums."""
    amount_columns = {
        "revenue": "price",
        "freight": "freight_value",
        "reverse_cost": "reverse_logistics_cost",
        "total_cost": "cost_to_serve",
    }
    # Pre-aggregate by corridor so the cube does not expand every item into four rows.
    corridors = (
        facts.filter(HAS_CORRIDOR_KEY)
        .groupBy(*CORRIDOR_KEY)
        .agg(
            *named_columns(
                item_count="count(*)",
                **{name: total(column) for name, column in amount_columns.items()},
            )
        )
    )
    subtotals = corridors.cube(*CORRIDOR_KEY).agg(
        *named_columns(
            level="array('corridor', 'category', 'state', 'total')[int(grouping_id())]",
            **{name: f"sum({name})" for name in ("item_count", *amount_columns)},
        )
    )
    return subtotals.selectExpr(
        "level",
        *CORRIDOR_KEY,
        "item_count",
        *amount_columns,
        "try_divide(total_cost, revenue) AS cost_ratio",
    )


def approx_ratio_quantiles(facts: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Estimate each corridor's median, 90th and 99th percentile cost ratio using mergeable sketches."""
    corridor_quantiles = (
        facts.filter(HAS_CORRIDOR_KEY)
        .groupBy(*CORRIDOR_KEY)
        .agg(
            *named_columns(
                item_count="count(*)",
                value_count="count(cost_pct_of_order)",
                quantiles=f"percentile_approx(cost_pct_of_order, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})",
            )
        )
    )
    return corridor_quantiles.filter(f"item_count >= {min_items}").selectExpr(
        *CORRIDOR_KEY,
        "value_count",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def approx_distinct_counts(facts: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and sellers per corridor, per state and overall.

    HyperLogLog sketches are built once per corridor; merging them does not double-count shared IDs.
    """
    id_columns = {
        "approx_orders": "order_id",
        "approx_customers": "customer_id",
        "approx_sellers": "seller_id",
    }
    sketch_exprs = {
        name: f"hll_sketch_agg({column}, {_SKETCH_BITS})"
        for name, column in id_columns.items()
    }
    corridors = (
        facts.filter(HAS_CORRIDOR_KEY)
        .groupBy(*CORRIDOR_KEY)
        .agg(*named_columns(item_count="count(*)", **sketch_exprs))
    )
    rollup_df = corridors.rollup("customer_state", "product_category_name").agg(
        *named_columns(
            level="CASE grouping_id() WHEN 0 THEN 'corridor' WHEN 1 THEN 'state' ELSE 'total' END",
            item_count="sum(item_count)",
            **{
                name: f"hll_sketch_estimate(hll_union_agg({name}))"
                for name in id_columns
            },
        )
    )
    return rollup_df.select("level", *CORRIDOR_KEY, "item_count", *id_columns)
