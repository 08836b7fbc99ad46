-- uses: processed_orders
SELECT * EXCLUDE (band_cost),
    sum(band_cost) OVER (ORDER BY band_start_km) / nullif(sum(band_cost) OVER (), 0) AS cumulative_cost_share
FROM (
    SELECT 250 * floor(distance_km / 250)::INT AS band_start_km, count(*) AS item_count,
        count(*) FILTER (freight_value = 0) AS free_items,
        avg(freight_value) FILTER (freight_value > 0) AS avg_paid_freight,
        avg(cost_pct_of_order) AS avg_cost_pct, avg(is_problem_order) AS problem_rate,
        coalesce(sum(cost_to_serve), 0) AS band_cost
    FROM processed_orders
    GROUP BY ALL
)
