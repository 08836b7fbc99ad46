"""Build the item-level fact table used by every analysis: distance, delivery outcome and cost to serve."""

from pyspark.sql import DataFrame, Observation

from lanecost.functions.columns import with_derived_columns, double, named_columns
from lanecost.functions.geodesy import is_valid_coordinate, with_geodesic_km
from lanecost.functions.numeric import flag
from lanecost.functions.timestamps import floor_days

# Reverse logistics cost as a multiple of an item's freight.
REVERSE_COST_FACTOR = 1.5

IS_CANCELLED = "(order_status <=> 'canceled')"
IS_FREE_SHIPPING = "(freight_value <=> 0)"
PAID_FREIGHT = "if(freight_value > 0, freight_value, NULL)"

SELLER_POINT = ("seller_lat", "seller_lng")
CUSTOMER_POINT = ("customer_lat", "customer_lng")
HAS_COORDINATES = (
    f"({is_valid_coordinate(*SELLER_POINT)} AND {is_valid_coordinate(*CUSTOMER_POINT)})"
)


def drop_missing_coordinates(
    master: DataFrame, counts: Observation | None = None
) -> DataFrame:
    """Keep items with valid seller and customer coordinates. ``counts`` records dropped and remaining row counts."""
    if counts is not None:
        master = master.observe(
            counts,
            *named_columns(
                dropped=f"count_if(NOT {HAS_COORDINATES})",
                remaining=f"count_if({HAS_COORDINATES})",
            ),
        )
    return master.filter(HAS_COORDINATES)


def with_distance(df: DataFrame) -> DataFrame:
    """Add ``distance_km`` from seller to customer."""
    return with_geodesic_km(df, "distance_km", SELLER_POINT, CUSTOMER_POINT)


def with_delivery_flags(df: DataFrame) -> DataFrame:
    """Add the delivery delay and outcome flags. Delayed means at least 24 hours late and excludes undelivered items."""
    return with_derived_columns(
        df,
        delivery_delay_days=floor_days("estimated_ts", "delivered_ts"),
        is_delayed=flag("delivery_delay_days > 0"),
        is_cancelled=flag(IS_CANCELLED),
        is_problem_order="greatest(is_delayed, is_cancelled)",
    )


def cost_to_serve(
    df: DataFrame, reverse_factor: float = REVERSE_COST_FACTOR
) -> DataFrame:
    """Add the cost to serve (freight plus reverse logistics for cancelled items) and its ratio to price."""
    return with_derived_columns(
        df,
        reverse_logistics_cost=f"is_cancelled * {double(reverse_factor)} * freight_value",
        cost_to_serve="freight_value + reverse_logistics_cost",
        cost_pct_of_order="try_divide(cost_to_serve, price)",
    )


def processed_orders(master: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Return items with valid coordinates, adding distance, flags and costs. Needs no shuffle and supports streaming."""
    return cost_to_serve(
        with_delivery_flags(with_distance(drop_missing_coordinates(master, counts)))
    )


def costed_items(master: DataFrame) -> DataFrame:
    """Return the rows of ``processed_orders`` without ``distance_km``, the only column Spark cannot prune."""
    return cost_to_serve(with_delivery_flags(drop_missing_coordinates(master)))


def get_distinct_routes(master: DataFrame) -> DataFrame:
    """Return the item count for each pair of seller and customer zip prefixes that has coordinates."""
    route_columns = [
        "seller_zip_code_prefix",
        "customer_zip_code_prefix",
        *SELLER_POINT,
        *CUSTOMER_POINT,
    ]
    return (
        master.dropna(subset=route_columns)
        .groupBy(*route_columns)
        .agg(*named_columns(item_count="count(*)"))
    )


def route_distances(master: DataFrame) -> DataFrame:
    """Compute the distance of each distinct route; null where a latitude is out of range."""
    return with_distance(get_distinct_routes(master)).drop(
        *SELLER_POINT, *CUSTOMER_POINT
    )
