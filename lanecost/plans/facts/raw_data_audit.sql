-- uses: parsed_times
WITH prefixes AS (
    SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
), verdicts (table_name, column_name, rule, failed) AS (
    SELECT 'order_items', 'order_id', 'orphan', order_id NOT IN (SELECT order_id FROM market_orders) FROM order_items
    UNION ALL
    SELECT 'order_items', 'product_id', 'orphan', product_id NOT IN (SELECT product_id FROM products) FROM order_items
    UNION ALL
    SELECT 'order_items', 'seller_id', 'orphan', seller_id NOT IN (SELECT seller_id FROM sellers) FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id', 'orphan', order_id NOT IN (SELECT order_id FROM market_orders)
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'order_id', 'orphan', order_id NOT IN (SELECT order_id FROM market_orders)
    FROM order_reviews
    UNION ALL
    SELECT 'market_orders', 'customer_id', 'orphan', customer_id NOT IN (SELECT customer_id FROM customers)
    FROM market_orders
    UNION ALL
    SELECT 'customers', 'customer_zip_code_prefix', 'orphan', customer_zip_code_prefix NOT IN (FROM prefixes)
    FROM customers
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix', 'orphan', seller_zip_code_prefix NOT IN (FROM prefixes) FROM sellers
    UNION ALL
    SELECT 'market_orders', column_name, 'unreadable', written NOT IN (SELECT text FROM parsed_times)
    FROM market_orders UNPIVOT INCLUDE NULLS (written FOR column_name IN (
        order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'order_items', 'price', 'not_positive', price <= 0 FROM order_items
    UNION ALL
    SELECT 'order_items', 'freight_value', 'negative', freight_value < 0 FROM order_items
    UNION ALL
    SELECT 'geolocation', 'geolocation_lat', 'out_of_range', abs(geolocation_lat) > 90 FROM geolocation
    UNION ALL
    SELECT 'order_payments', '*', 'repeated', row_number() OVER (PARTITION BY t) > 1 FROM order_payments AS t
    UNION ALL
    SELECT 'order_reviews', '*', 'repeated', row_number() OVER (PARTITION BY t) > 1 FROM order_reviews AS t
    UNION ALL
    SELECT 'geolocation', '*', 'repeated', row_number() OVER (PARTITION BY t) > 1 FROM geolocation AS t
)
SELECT table_name, column_name, rule, count(*) AS row_count,
    count(*) FILTER (failed IS NULL) AS null_rows, count(*) FILTER (failed) AS failed_rows
FROM verdicts
GROUP BY ALL
