-- One row per distinct request and categorical feature that has a value.
FROM (
    SELECT DISTINCT request_id, requested_at, coalesce(payment_type, 'unknown') AS payment_type,
        coalesce(product_category_name, 'unknown') AS product_category_name, customer_state, seller_state
    FROM score_requests
) UNPIVOT (level FOR feature IN (payment_type, product_category_name, customer_state, seller_state))
