-- uses: processed_orders, fact_overview
SELECT scenario_id, count(price) AS affected_items,
    affected_items * (1 - drop_rate / 100) * assumed_freight AS freight_saved,
    coalesce(affected_items * drop_rate / 100 * avg(is_problem_order) * 1.5 * assumed_freight, 0) AS reverse_saved,
    coalesce(affected_items * drop_rate / 100 * avg(price) * profit_margin / 100, 0) AS margin_lost,
    freight_saved + reverse_saved - margin_lost AS net_total,
    dataset_months, net_total / dataset_months AS net_monthly, net_total > 0 AS is_positive
FROM fact_overview, policy_scenarios
LEFT JOIN processed_orders ON freight_value = 0 AND price < threshold
GROUP BY scenario_id, drop_rate, profit_margin, assumed_freight, dataset_months
