"""Cost-to-serve breakdowns by dimensions other than corridor: lane, distance, order and seller."""

from pyspark.sql import DataFrame

from lanecost.functions.columns import Sql, with_derived_columns, named_columns
from lanecost.functions.numeric import total
from lanecost.functions.timestamps import floor_days
from lanecost.operators.corridors import MIN_ITEMS
from lanecost.operators.facts import PAID_FREIGHT, IS_FREE_SHIPPING
from lanecost.sources.schemas import CORRIDOR_KEY


def _means_and_day_quantile(
    df: DataFrame,
    group_keys: list[str],
    mean_columns: dict[str, str],
    days_expr: Sql,
    quantile: float,
) -> DataFrame:
    """Compute ``item_count``, the named means and the exact quantile of whole days (``days``) per group.

    Items are pre-aggregated by day value, so the quantile is computed from a small histogram
    regardless of group size.
    """
    histogram = (
        with_derived_columns(df, days=days_expr)
        .groupBy(*group_keys, "days")
        .agg(
            *named_columns(
                items="count(*)",
                **{
                    f"{name}_sum": f"sum({column})"
                    for name, column in mean_columns.items()
                },
                **{
                    f"{name}_count": f"count({column})"
                    for name, column in mean_columns.items()
                },
            )
        )
    )
    return histogram.groupBy(*group_keys).agg(
        *named_columns(
            item_count="sum(items)",
            **{
                name: f"try_divide(sum({name}_sum), sum({name}_count))"
                for name in mean_columns
            },
            days=f"percentile(days, {quantile}, items)",
        )
    )


def state_lane_costs(facts: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Aggregate distance, cost, failure rates and p90 transit time per origin-to-destination state lane."""
    lane_keys = ["seller_state", "customer_state"]
    mean_columns = {
        "avg_distance_km": "distance_km",
        "avg_cost_to_serve": "cost_to_serve",
        "avg_cost_pct": "cost_pct_of_order",
        "delay_rate": "is_delayed",
        "cancel_rate": "is_cancelled",
    }
    transit_days = floor_days("purchase_ts", "delivered_ts")
    lanes = _means_and_day_quantile(
        facts.dropna(subset=lane_keys),
        lane_keys,
        mean_columns,
        transit_days,
        quantile=0.9,
    )
    return lanes.filter(f"item_count >= {min_items}").withColumnRenamed(
        "days", "p90_transit_days"
    )


def distance_band_costs(facts: DataFrame, band_km: int = 250) -> DataFrame:
    """Aggregate freight, cost ratio and problem rate by distance band, with the cumulative share of total cost."""
    banded = with_derived_columns(
        facts, band_start_km=f"int(floor(distance_km / {band_km}) * {band_km})"
    )
    bands = banded.groupBy("band_start_km").agg(
        *named_columns(
            item_count="count(*)",
            free_items=f"count_if({IS_FREE_SHIPPING})",
            avg_paid_freight=f"avg({PAID_FREIGHT})",
            avg_cost_pct="avg(cost_pct_of_order)",
            problem_rate="avg(is_problem_order)",
            cost=total("cost_to_serve"),
        )
    )
    # An unpartitioned window is safe here: distances on Earth span at most 81 bands of 250 km.
    cumulative_share = (
        "try_divide(sum(cost) OVER (ORDER BY band_start_km), sum(cost) OVER ())"
    )
    return with_derived_columns(bands, cumulative_cost_share=cumulative_share).drop(
        "cost"
    )


def order_cost_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate basket value and cost per order, across all of its sellers."""
    return facts.groupBy("order_id").agg(
        *named_columns(
            item_count="count(*)",
            seller_count="count(DISTINCT seller_id)",
            basket_value=total("price"),
            total_cost=total("cost_to_serve"),
            cost_ratio=f"try_divide({total('cost_to_serve')}, {total('price')})",
            max_distance_km="max(distance_km)",
            ships_free=f"every({IS_FREE_SHIPPING})",
            is_problem_order="max(is_problem_order)",
        )
    )


def seller_scorecard(facts: DataFrame, corridors: DataFrame) -> DataFrame:
    """Compare each seller's cost ratio and problem rate with the values expected from their corridor mix."""
    baselines = corridors.selectExpr(
        *CORRIDOR_KEY, "avg_cost_pct AS usual_ratio", "problem_rate AS usual_rate"
    )
    mean_columns = {
        "avg_cost_pct": "cost_pct_of_order",
        "problem_rate": "is_problem_order",
        "expected_cost_pct": "usual_ratio",
        "expected_problem_rate": "usual_rate",
    }
    enriched_facts = facts.join(baselines, CORRIDOR_KEY, "left")
    sellers = _means_and_day_quantile(
        enriched_facts, ["seller_id"], mean_columns, "delivery_delay_days", quantile=0.5
    )
    order_counts = facts.groupBy("seller_id").agg(
        *named_columns(order_count="count(DISTINCT order_id)")
    )
    return sellers.join(order_counts, "seller_id").selectExpr(
        "seller_id",
        "item_count",
        "order_count",
        "avg_cost_pct",
        "problem_rate",
        "days AS median_delay_days",
        "expected_cost_pct",
        "expected_problem_rate",
    )
