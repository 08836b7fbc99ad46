"""Clean raw orders, payments and coordinates, producing one row per key."""

from pyspark.sql import DataFrame

from lanecost.functions.columns import with_derived_columns, named_columns
from lanecost.functions.exact_sums import mean_of_parts, split_exactly, sum_parts
from lanecost.functions.timestamps import parse_timestamp

# Maps each parsed timestamp column to its raw string column.
ORDER_TIMESTAMP_COLUMNS = {
    "purchase_ts": "order_purchase_timestamp",
    "delivered_ts": "order_delivered_customer_date",
    "estimated_ts": "order_estimated_delivery_date",
}

# Structs compare field by field with null lowest; ``~`` reverses the order of the sequence numbers.
LARGEST_PAYMENT = """max_by(
    struct(payment_sequential, payment_type, payment_installments, payment_value),
    struct(payment_value, ~payment_sequential))"""


def with_order_timestamps(orders: DataFrame) -> DataFrame:
    """Add the purchase, delivery and estimated delivery timestamps. Unparseable values become null."""
    return with_derived_columns(
        orders,
        **{
            name: parse_timestamp(raw_column)
            for name, raw_column in ORDER_TIMESTAMP_COLUMNS.items()
        },
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null raw purchase timestamp. Unparseable ones are kept with a null ``purchase_ts``."""
    purchased_orders = orders.filter("order_purchase_timestamp IS NOT NULL")
    return with_order_timestamps(purchased_orders).select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS
    )


def primary_payment(payments: DataFrame) -> DataFrame:
    """Return the largest payment per order, ranking nulls last and breaking ties by earliest payment."""
    largest_payments = payments.groupBy("order_id").agg(
        *named_columns(payment=LARGEST_PAYMENT)
    )
    return largest_payments.select("order_id", "payment.*").drop("payment_sequential")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the unweighted mean latitude and longitude for each zip prefix.

    Exact summation keeps distances, and the models trained on them, reproducible across runs.
    """

    def build_mean_sql(column: str) -> str:
        return mean_of_parts(
            sum_parts(f"{column}_parts"), f"count(geolocation_{column})"
        )

    points = with_derived_columns(
        geolocation,
        zip_prefix="geolocation_zip_code_prefix",
        lat_parts=split_exactly("geolocation_lat"),
        lng_parts=split_exactly("geolocation_lng"),
    )
    return points.groupBy("zip_prefix").agg(
        *named_columns(lat=build_mean_sql("lat"), lng=build_mean_sql("lng"))
    )
