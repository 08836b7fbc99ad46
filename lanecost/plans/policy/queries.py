"""Queries for estimating the margin impact of restricting free shipping."""

from pyspark.sql import DataFrame, SparkSession
from lanecost.operators.policy import freight
from lanecost.plans.workspaces import fact_columns, open_workspace
from lanecost.sources.schemas import CORRIDOR_KEY, ITEM_KEY, SHIPMENT_COLUMNS
from lanecost.sources.workspace import Workspace


def freight_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's typical freight cost from the items with paid freight."""
    facts = _load_facts(spark, data_dir, *ITEM_KEY, *SHIPMENT_COLUMNS)
    return freight.estimate_freight(facts, Workspace(spark, data_dir).read("products"))


def _load_facts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    columns = [
        "price",
        "freight_value",
        "purchase_ts",
        "is_problem_order",
        *extra_columns,
    ]
    return fact_columns(spark, data_dir, *columns, reread=True)
