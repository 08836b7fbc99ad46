-- uses: processed_orders
SELECT ['corridor', 'category', 'state', 'total'][grouping(product_category_name, customer_state) + 1] AS level,
    product_category_name, customer_state, count(*) AS item_count,
    coalesce(sum(price), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight,
    coalesce(sum(reverse_logistics_cost), 0) AS reverse_cost, coalesce(sum(cost_to_serve), 0) AS total_cost,
    total_cost / nullif(revenue, 0) AS cost_ratio
FROM processed_orders
WHERE product_category_name IS NOT NULL AND customer_state IS NOT NULL
GROUP BY CUBE (product_category_name, customer_state)
