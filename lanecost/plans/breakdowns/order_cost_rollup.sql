-- uses: processed_orders
SELECT order_id, count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
    coalesce(sum(price), 0) AS basket_value, coalesce(sum(cost_to_serve), 0) AS total_cost,
    total_cost / nullif(basket_value, 0) AS cost_ratio, max(distance_km) AS max_distance_km,
    count(*) FILTER (freight_value = 0) = count(*) AS ships_free, any_value(is_problem_order) AS is_problem_order
FROM processed_orders
GROUP BY order_id
