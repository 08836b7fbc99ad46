-- uses: model_frame, indicator_layout
SELECT order_id, order_item_id, distance_km, price, freight_value, payment_installments, order_month, is_problem_order,
    (SELECT 5 + count(*)::INT FROM indicator_layout) AS feature_count,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_positions,
    coalesce(list(indicator ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_names
FROM model_frame UNPIVOT (level FOR feature IN (payment_type, product_category_name, customer_state, seller_state))
LEFT JOIN indicator_layout USING (feature, level)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
