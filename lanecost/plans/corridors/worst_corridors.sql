-- uses: corridor_summary
SELECT *, count(*) OVER () AS worst_count
FROM (
    SELECT * EXCLUDE (cost_rank), quantile_cont(avg_cost_pct, 0.9) OVER () AS cutoff, count(*) OVER () AS corridor_count
    FROM corridor_summary
)
WHERE avg_cost_pct >= cutoff
