-- uses: corridor_summary
SELECT cost_rank, product_category_name AS category, customer_state, total_orders,
    'BRL ' || round(avg_cost_to_serve::DECIMAL(30, 8), 2) AS avg_cost,
    round((avg_cost_pct * 100)::DECIMAL(30, 8), 2) || '%' AS cost_pct,
    round((problem_rate * 100)::DECIMAL(30, 8), 2) || '%' AS problem_pct
FROM corridor_summary
WHERE cost_rank <= 10
