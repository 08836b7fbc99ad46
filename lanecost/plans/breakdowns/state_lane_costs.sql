-- uses: processed_orders
SELECT seller_state, customer_state, count(*) AS item_count, avg(distance_km) AS avg_distance_km,
    avg(cost_to_serve) AS avg_cost_to_serve, avg(cost_pct_of_order) AS avg_cost_pct,
    avg(is_delayed) AS delay_rate, avg(is_cancelled) AS cancel_rate,
    quantile_cont(floor((epoch(delivered_ts) - epoch(purchase_ts)) / 86400), 0.9) AS p90_transit_days
FROM processed_orders
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
