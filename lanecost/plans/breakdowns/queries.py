"""Cost and failure breakdowns by lane, distance, basket and seller, plus order outcomes."""

from pyspark.sql import DataFrame, SparkSession

from lanecost.operators import breakdowns
from lanecost.operators.cleaning import clean_orders
from lanecost.plans.workspaces import fact_columns, open_workspace
from lanecost.sources.workspace import Workspace

_COST_COLUMNS = [
    "distance_km",
    "price",
    "freight_value",
    "cost_to_serve",
    "cost_pct_of_order",
    "is_problem_order",
]


def state_lane_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, cost, delivery time and failures by origin and destination state."""
    shipment_columns = [
        "seller_state",
        "customer_state",
        "purchase_ts",
        "delivered_ts",
        "is_delayed",
        "is_cancelled",
    ]
    return breakdowns.state_lane_costs(
        fact_columns(spark, data_dir, *shipment_columns, *_COST_COLUMNS)
    )


def distance_band_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight, cost ratio and failures by shipping distance band."""
    return breakdowns.distance_band_costs(fact_columns(spark, data_dir, *_COST_COLUMNS))


def order_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up item costs to the order level."""
    return breakdowns.order_cost_rollup(
        fact_columns(spark, data_dir, "order_id", "seller_id", *_COST_COLUMNS)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's shipping cost and failures with the expected values for their corridors."""
    workspace = open_workspace(spark, data_dir)
    return breakdowns.seller_scorecard(workspace.facts(), workspace.corridors())
