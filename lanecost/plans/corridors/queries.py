"""Queries that identify the corridors with the highest cost to serve and their cost drivers."""

from pyspark.sql import DataFrame, SparkSession

from lanecost.jobs.costing import run_corridor_costing
from lanecost.operators import corridor_detail, corridors
from lanecost.plans.workspaces import fact_columns, open_workspace
from lanecost.sources.schemas import CORRIDOR_KEY, ITEM_KEY


def corridor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table and corridor report, and rank corridors by cost-to-price ratio."""
    return run_corridor_costing(open_workspace(spark, data_dir))


def state_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by the mean cost ratio of their corridors in the saved report."""
    return corridors.rank_states(
        corridors.summarize_states(open_workspace(spark, data_dir).corridors())
    )


def top_corridors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten costliest corridors, formatted for display."""
    return corridors.format_corridors(
        corridors.get_top_corridors(open_workspace(spark, data_dir).corridors())
    )


def worst_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst decile of corridors by cost ratio, with the cutoff and the count at or above it."""
    return corridors.get_worst_corridors(open_workspace(spark, data_dir).corridors())


def worst_corridor_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items shipped in the worst corridors."""
    return _load_worst_corridor_items(spark, data_dir).select(
        *ITEM_KEY,
        *CORRIDOR_KEY,
        "purchase_ts",
        "price",
        "freight_value",
        "cost_pct_of_order",
        "is_problem_order"
    )


def worst_corridor_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers by shipping cost in each of the worst corridors."""
    return corridor_detail.get_top_sellers_by_cost(
        _load_worst_corridor_items(spark, data_dir)
    )


def corridor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost ratio and problem rate per corridor, to separate persistent from one-off losses."""
    facts = fact_columns(
        spark,
        data_dir,
        *CORRIDOR_KEY,
        "purchase_ts",
        "cost_pct_of_order",
        "is_problem_order"
    )
    return corridor_detail.compute_monthly_trend(facts)


def cost_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, freight and reverse logistics cost by corridor, category, state and overall."""
    amount_columns = [
        "price",
        "freight_value",
        "reverse_logistics_cost",
        "cost_to_serve",
    ]
    return corridor_detail.compute_cost_subtotals(
        fact_columns(spark, data_dir, *CORRIDOR_KEY, *amount_columns)
    )


def approx_corridor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost ratio quantiles per corridor, since a few cheap items can skew the mean."""
    return corridor_detail.approx_ratio_quantiles(
        fact_columns(spark, data_dir, *CORRIDOR_KEY, "cost_pct_of_order")
    )


def approx_corridor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders, customers and sellers a policy would affect per corridor, state and overall."""
    facts = fact_columns(
        spark, data_dir, *CORRIDOR_KEY, "order_id", "customer_id", "seller_id"
    )
    return corridor_detail.approx_distinct_counts(facts)


def _load_worst_corridor_items(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = open_workspace(spark, data_dir)
    return corridors.worst_corridor_items(workspace.facts(), workspace.corridors())
