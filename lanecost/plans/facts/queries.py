"""Queries that transform the raw export into the item fact table."""

from pyspark.sql import DataFrame, SparkSession

from lanecost.functions.columns import named_columns
from lanecost.jobs.costing import store_facts
from lanecost.operators import cleaning, facts, master, quality
from lanecost.operators.policy.baseline import DATASET_MONTHS, MEAN_PAID_FREIGHT
from lanecost.plans.workspaces import fact_columns, open_workspace
from lanecost.sources.scratch import materialize
from lanecost.sources.workspace import Workspace

QUARANTINE_TABLE = "quarantined_items"


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a purchase time, with their three time columns parsed as timestamps."""
    return cleaning.clean_orders(Workspace(spark, data_dir).read("market_orders"))


def primary_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single largest payment per order, so split payments do not fan out item joins."""
    return cleaning.primary_payment(Workspace(spark, data_dir).read("order_payments"))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean coordinate of each postal prefix."""
    return cleaning.zip_centroids(Workspace(spark, data_dir).read("geolocation"))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to its order, product, customer, seller, primary payment and route coordinates."""
    return master.master_table(Workspace(spark, data_dir).read)


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geodesic distance of each distinct seller-to-customer route."""
    return facts.route_distances(master_table(spark, data_dir))


def processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the fact table: geolocated items with distance, delivery flags and costs."""
    workspace = open_workspace(spark, data_dir)
    store_facts(workspace)
    return workspace.facts()


def fact_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact table in one row: item counts, date range and the freight rate that projections assume."""
    facts_df = fact_columns(
        spark, data_dir, "freight_value", "purchase_ts", "is_delayed", "is_cancelled"
    )
    return facts_df.agg(
        *named_columns(
            item_count="count(*)",
            free_items=f"count_if({facts.IS_FREE_SHIPPING})",
            delayed_items="count_if(is_delayed = 1)",
            cancelled_items="count_if(is_cancelled = 1)",
            first_purchase="min(purchase_ts)",
            last_purchase="max(purchase_ts)",
            dataset_months=DATASET_MONTHS,
            assumed_freight=MEAN_PAID_FREIGHT,
        )
    )


def item_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize where raw items and their revenue are dropped before modelling, and quarantine those items."""
    workspace = open_workspace(spark, data_dir)
    outcomes = materialize(quality.classify_item_outcomes(workspace.read), "outcomes")
    workspace.table(QUARANTINE_TABLE).replace(
        outcomes.filter(f"outcome != '{quality.MODELLED}'")
    )
    return quality.summarize_attrition(outcomes)


def raw_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations, unparseable timestamps, invalid numbers and duplicate rows."""
    return quality.raw_data_audit(Workspace(spark, data_dir).read_as_loaded)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match their prices and freight."""
    read_table = Workspace(spark, data_dir).read
    return quality.payment_reconciliation(
        read_table("order_items"), read_table("order_payments")
    )
