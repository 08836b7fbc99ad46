"""Explicit schemas for all inputs, so readers never rely on schema inference."""

_ORDER_COLUMNS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string"
)

# The eight tables of a marketplace export.
EXPORT_SCHEMAS = {
    "market_orders": _ORDER_COLUMNS,
    "order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date string"
    ),
    "products": "product_id string, product_category_name string, product_weight_g int",
    "customers": (
        "customer_id string, customer_zip_code_prefix bigint, customer_city string, customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    "geolocation": "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double",
}

# Inputs delivered separately from the export.
FEED_SCHEMAS = {
    "order_updates": (
        f"update_id bigint, {_ORDER_COLUMNS}, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_requests": (
        "request_id bigint, requested_at timestamp_ntz, price double, freight_value double, "
        "distance_km double, payment_installments int, order_month int, payment_type string, "
        "product_category_name string, customer_state string, seller_state string"
    ),
    "policy_scenarios": "scenario_id bigint, threshold int, drop_rate double, profit_margin double",
    "warehouse_costs": "warehouse_state string, monthly_running_cost double, monthly_stocking_cost double",
    "haul_rates": "from_km bigint, parcel_base double, parcel_per_kg double, bulk_per_kg double",
}

INPUT_SCHEMAS = {**EXPORT_SCHEMAS, **FEED_SCHEMAS}

# Source tables for the item fact table.
FACT_INPUTS = [table for table in EXPORT_SCHEMAS if table != "order_reviews"]

ITEM_KEY = ["order_id", "order_item_id"]
CORRIDOR_KEY = ["product_category_name", "customer_state"]
# Fact columns describing a shipment's product, origin and destination.
SHIPMENT_COLUMNS = ["product_id", *CORRIDOR_KEY, "seller_state", "distance_km"]
