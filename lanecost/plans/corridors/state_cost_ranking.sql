-- uses: corridor_summary
SELECT *, row_number() OVER (ORDER BY avg_cost_pct DESC NULLS LAST, customer_state)::INT AS state_rank
FROM (
    SELECT customer_state, count(*) AS corridors, sum(total_orders)::BIGINT AS total_orders,
        avg(avg_cost_pct) AS avg_cost_pct
    FROM corridor_summary
    GROUP BY customer_state
)
