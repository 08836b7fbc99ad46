-- uses: processed_orders, corridor_summary
SELECT DISTINCT ON (product_category_name, customer_state, purchase_month)
    product_category_name, customer_state, purchase_month,
    count(*) OVER this_month AS item_count,
    avg(cost_pct_of_order) OVER this_month AS avg_cost_pct,
    avg(is_problem_order) OVER this_month AS problem_rate,
    avg(cost_pct_of_order) OVER (corridor ORDER BY nth RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_cost_pct,
    avg(cost_pct_of_order) OVER (corridor ORDER BY nth RANGE 2 PRECEDING) AS trailing_cost_pct
FROM (
    SELECT *, strftime(purchase_ts, '%Y-%m') AS purchase_month,
        date_diff('month', DATE '2000-01-01', purchase_ts) AS nth
    FROM processed_orders SEMI JOIN corridor_summary USING (product_category_name, customer_state)
    WHERE purchase_ts IS NOT NULL
)
WINDOW corridor AS (PARTITION BY product_category_name, customer_state),
    this_month AS (PARTITION BY product_category_name, customer_state, nth)
