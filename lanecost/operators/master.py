"""Join every order item to its order, product, customer, seller, payment and coordinates.

The narrow tables are pre-joined, so order items, by far the largest table, go through three joins
rather than seven. Every lookup is unique on its join key. None is guaranteed to be small, so there
are no broadcast hints: AQE broadcasts those that turn out small at runtime, and otherwise splits
partitions skewed by a hot seller, product, customer, order or zip prefix.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanecost.operators.cleaning import clean_orders, primary_payment, zip_centroids
from lanecost.sources.tables import TableReader

MASTER_COLUMNS = [
    *("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    *("customer_id", "order_status", "purchase_ts", "delivered_ts", "estimated_ts"),
    "product_category_name",
    *("customer_zip_code_prefix", "customer_city", "customer_state"),
    *("seller_zip_code_prefix", "seller_city", "seller_state"),
    *("payment_type", "payment_installments"),
    *("customer_lat", "customer_lng", "seller_lat", "seller_lng"),
]


@dataclass(frozen=True)
class ItemLookups:
    """Lookup tables for order items, with one row per order, product and seller.

    Jobs that do not need the product category can set ``products`` to None to skip that join.
    """

    orders: DataFrame
    products: DataFrame | None
    sellers: DataFrame

    @classmethod
    def from_tables(
        cls, read_table: TableReader, centroids: DataFrame | None = None
    ) -> "ItemLookups":
        """Build the lookups from the six non-item raw tables, or from five plus precomputed centroids."""
        if centroids is None:
            # This small extra shuffle gives AQE size statistics for the aggregated centroids. Without
            # it, a join directly on the aggregate could use neither broadcast nor skew handling.
            centroids = zip_centroids(read_table("geolocation")).hint("rebalance")
        customers = join_coordinates(read_table("customers"), centroids, "customer")
        orders_with_payment = join_primary_payment(
            clean_orders(read_table("market_orders")), read_table("order_payments")
        )
        return cls(
            orders=orders_with_payment.join(customers, "customer_id", "left"),
            products=read_table("products").select(
                "product_id", "product_category_name"
            ),
            sellers=join_coordinates(read_table("sellers"), centroids, "seller"),
        )


def join_coordinates(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Left join zip prefix centroids to customers or sellers, depending on ``role``."""
    join_key = f"{role}_zip_code_prefix"
    coordinates = centroids.selectExpr(
        f"zip_prefix AS {join_key}", f"lat AS {role}_lat", f"lng AS {role}_lng"
    )
    return df.join(coordinates, join_key, "left")


def join_primary_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the type and instalment count of each order's primary payment."""
    return orders.join(
        primary_payment(payments).drop("payment_value"), "order_id", "left"
    )


def attach_lookups(items: DataFrame, lookups: ItemLookups) -> DataFrame:
    """Return one row per item that matches a cleaned order; other lookups yield nulls when unmatched.

    Orders are joined last to keep their wide rows out of the other two shuffles.
    """
    if lookups.products is not None:
        items = items.join(lookups.products, "product_id", "left")
    joined = items.join(lookups.sellers, "seller_id", "left").join(
        lookups.orders, "order_id"
    )
    return joined.select(*(name for name in MASTER_COLUMNS if name in joined.columns))


def master_table(
    read_table: TableReader, centroids: DataFrame | None = None
) -> DataFrame:
    """Denormalize the seven raw tables at item grain. Passing ``centroids`` skips reading geolocation."""
    return attach_lookups(
        read_table("order_items"), ItemLookups.from_tables(read_table, centroids)
    )
