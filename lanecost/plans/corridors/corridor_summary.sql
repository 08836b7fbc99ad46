-- uses: processed_orders
SELECT product_category_name, customer_state, count(*) AS total_orders,
    favg(cost_to_serve) AS avg_cost_to_serve, favg(cost_pct_of_order) AS avg_cost_pct,
    avg(is_problem_order) AS problem_rate,
    row_number() OVER (ORDER BY avg_cost_pct DESC NULLS LAST, product_category_name, customer_state)::INT AS cost_rank
FROM processed_orders
WHERE product_category_name IS NOT NULL AND customer_state IS NOT NULL
GROUP BY product_category_name, customer_state
HAVING count(*) >= 5
