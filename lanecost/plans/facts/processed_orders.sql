-- uses: master_table, route_distances
SELECT master_table.*, distance_km,
    floor((epoch(delivered_ts) - epoch(estimated_ts)) / 86400)::BIGINT AS delivery_delay_days,
    if(delivery_delay_days > 0, 1, 0) AS is_delayed,
    if(order_status = 'canceled', 1, 0) AS is_cancelled,
    is_delayed | is_cancelled AS is_problem_order,
    freight_value * 1.5 * is_cancelled AS reverse_logistics_cost,
    freight_value + reverse_logistics_cost AS cost_to_serve,
    cost_to_serve / nullif(price, 0) AS cost_pct_of_order
FROM master_table
JOIN route_distances USING (seller_zip_code_prefix, customer_zip_code_prefix)
WHERE distance_km IS NOT NULL
