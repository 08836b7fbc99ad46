-- uses: processed_orders
FROM (
    SELECT order_id, order_item_id, coalesce(payment_type, 'unknown') AS payment_type,
        coalesce(product_category_name, 'unknown') AS product_category_name, customer_state, seller_state,
        distance_km, price, freight_value, payment_installments, month(purchase_ts)::INT AS order_month,
        is_problem_order
    FROM processed_orders
)
WHERE COLUMNS(*) IS NOT NULL
