"""Queries that estimate customer locations and propose warehouse sites."""

from pyspark.sql import DataFrame, SparkSession

from lanecost.operators.siting import medians, network, sites
from lanecost.plans.workspaces import fact_columns
from lanecost.sources.workspace import Workspace

_DESTINATION_COLUMNS = ["customer_lat", "customer_lng", "customer_state", "distance_km"]


def warehouse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose eight regional warehouse sites by clustering delivery locations."""
    return sites.propose_warehouse_sites(
        fact_columns(spark, data_dir, *_DESTINATION_COLUMNS)
    )


def warehouse_network_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare savings from the best networks of one to eight warehouses with restricting free shipping."""
    return network.compute_network_savings(
        *_prepare_network_study(
            spark, data_dir, "price", "freight_value", "is_problem_order"
        )
    )


def warehouse_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to stock at each warehouse in the recommended network, with their savings."""
    return network.build_stock_plan(_prepare_network_study(spark, data_dir)[0])


def zip_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each postal prefix, showing where outliers have shifted its centroid."""
    return medians.compute_geometric_medians(
        Workspace(spark, data_dir).read("geolocation")
    )


def _prepare_network_study(
    spark: SparkSession, data_dir: str, *also: str
) -> tuple[network.NetworkStudy, DataFrame]:
    sale_columns = ["product_id", "seller_lat", "seller_lng", "purchase_ts", *also]
    facts = fact_columns(
        spark, data_dir, *_DESTINATION_COLUMNS, *sale_columns, reread=True
    )
    read_table = Workspace(spark, data_dir).read
    return (
        network.NetworkStudy.prepare(
            facts, *map(read_table, ("products", "warehouse_costs", "haul_rates"))
        ),
        facts,
    )
