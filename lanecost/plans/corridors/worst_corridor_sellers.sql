-- uses: processed_orders, worst_corridors
WITH corridor_sellers AS (
    SELECT product_category_name, customer_state, seller_id, count(*) AS item_count,
        coalesce(sum(cost_to_serve), 0) AS total_cost, avg(distance_km) AS avg_distance_km,
        avg(is_problem_order) AS problem_rate
    FROM processed_orders SEMI JOIN worst_corridors USING (product_category_name, customer_state)
    GROUP BY ALL
)
SELECT product_category_name, customer_state,
    row_number() OVER (corridor ORDER BY round(total_cost, 4) DESC, seller_id)::INT AS seller_rank,
    seller_id, item_count, total_cost, total_cost / nullif(sum(total_cost) OVER corridor, 0) AS cost_share,
    avg_distance_km, problem_rate
FROM corridor_sellers
WINDOW corridor AS (PARTITION BY product_category_name, customer_state)
QUALIFY seller_rank <= 3
