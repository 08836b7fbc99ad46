-- uses: processed_orders, fact_overview
WITH affected AS (
    SELECT threshold::INT AS threshold, count(price) AS n, avg(price) AS mean_price, avg(is_problem_order) AS rate
    FROM range(0, 301, 10) AS thresholds (threshold)
    LEFT JOIN processed_orders ON freight_value = 0 AND price < threshold
    GROUP BY ALL
), settings AS (
    SELECT threshold, halves / 2 AS drop_rate, margin::DOUBLE AS profit_margin, n AS affected_items,
        coalesce(n * ((1 - drop_rate / 100) * assumed_freight
            + drop_rate / 100 * (rate * 1.5 * assumed_freight - mean_price * profit_margin / 100)), 0) AS net_total,
        net_total / dataset_months AS net_monthly
    FROM affected, range(41) AS drops (halves), range(1, 31) AS margins (margin), fact_overview
)
SELECT *,
    row_number() OVER (PARTITION BY drop_rate, profit_margin ORDER BY round(net_total, 4) DESC, threshold) = 1
        AS is_best
FROM settings
