-- uses: request_levels, indicator_layout
WITH filled AS (
    SELECT DISTINCT request_id, coalesce(distance_km, 450) AS distance_km, coalesce(price, 120) AS price,
        coalesce(freight_value, 25) AS freight_value, coalesce(payment_installments, 2) AS payment_installments,
        coalesce(order_month, 7) AS order_month
    FROM score_requests
), hot AS (
    SELECT request_id, list(slot ORDER BY slot) AS slots, list(indicator ORDER BY slot) AS indicators
    FROM request_levels JOIN indicator_layout USING (feature, level)
    GROUP BY request_id
)
SELECT request_id,
    if(price BETWEEN 1 AND 10000 AND freight_value BETWEEN 0 AND 1000 AND distance_km BETWEEN 1 AND 5000
        AND payment_installments BETWEEN 1 AND 24 AND order_month BETWEEN 1 AND 12, 'accepted', 'rejected') AS status,
    distance_km, price, freight_value, payment_installments, order_month,
    (SELECT 5 + count(*)::INT FROM indicator_layout) AS feature_count,
    if(status = 'accepted', coalesce(slots, []), NULL) AS hot_positions,
    if(status = 'accepted', coalesce(indicators, []), NULL) AS hot_names
FROM filled LEFT JOIN hot USING (request_id)
