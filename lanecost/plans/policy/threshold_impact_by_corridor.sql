-- uses: processed_orders, corridor_summary, fact_overview
WITH members AS (
    SELECT *, freight_value = 0 AND price < 80 AS affected
    FROM processed_orders SEMI JOIN corridor_summary USING (product_category_name, customer_state)
)
SELECT product_category_name, customer_state,
    coalesce(avg(freight_value) FILTER (freight_value > 0), assumed_freight) AS paid_freight,
    count(*) FILTER (affected) AS affected_items,
    paid_freight * affected_items * 0.95 AS freight_saved,
    coalesce(avg(is_problem_order) FILTER (affected) * affected_items * 0.05 * 1.5 * paid_freight, 0) AS reverse_saved,
    coalesce(avg(price) FILTER (affected) * affected_items * 0.05 * 0.1, 0) AS margin_lost,
    freight_saved + reverse_saved - margin_lost AS net_total, net_total / dataset_months AS net_monthly
FROM members, fact_overview
GROUP BY product_category_name, customer_state, assumed_freight, dataset_months
