-- uses: processed_orders, corridor_summary
SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    avg(cost_pct_of_order) AS avg_cost_pct, avg(is_problem_order) AS problem_rate,
    median(delivery_delay_days::DOUBLE) AS median_delay_days,
    avg(usual.avg_cost_pct) AS expected_cost_pct, avg(usual.problem_rate) AS expected_problem_rate
FROM processed_orders
LEFT JOIN corridor_summary AS usual USING (product_category_name, customer_state)
GROUP BY seller_id
