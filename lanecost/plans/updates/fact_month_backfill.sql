-- uses: processed_orders
SELECT coalesce(strftime(purchase_ts, '%Y-%m'), 'unknown') AS purchase_month, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, sum(is_problem_order)::BIGINT AS problem_items,
    coalesce(sum(price), 0) AS revenue, coalesce(sum(cost_to_serve), 0) AS total_cost
FROM processed_orders
GROUP BY ALL
