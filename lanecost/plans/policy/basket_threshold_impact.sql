-- uses: processed_orders, fact_overview
WITH free_with_basket AS (
    SELECT order_id, price, is_problem_order, basket
    FROM processed_orders
    JOIN (SELECT order_id, round(sum(price), 2) AS basket FROM order_items GROUP BY ALL) USING (order_id)
    WHERE freight_value = 0 AND price IS NOT NULL
)
SELECT scenario_id, count(price) AS affected_items, count(DISTINCT order_id) AS affected_orders,
    affected_items * (1 - drop_rate / 100) * assumed_freight AS freight_saved,
    coalesce(affected_items * drop_rate / 100 * avg(is_problem_order) * 1.5 * assumed_freight, 0) AS reverse_saved,
    coalesce(affected_items * drop_rate / 100 * avg(price) * profit_margin / 100, 0) AS margin_lost,
    freight_saved + reverse_saved - margin_lost AS net_total, net_total / dataset_months AS net_monthly
FROM fact_overview, policy_scenarios
LEFT JOIN free_with_basket ON basket < threshold
GROUP BY scenario_id, drop_rate, profit_margin, assumed_freight, dataset_months
