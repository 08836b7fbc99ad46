-- uses: did_items
WITH cells AS (
    SELECT purchase_month, treated, count(*) AS n, avg(price) AS mean, count(*) * var_pop(price) AS squares
    FROM did_items
    WHERE price IS NOT NULL AND purchase_month IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT purchase_month, sum(if(treated = 1, mean, -mean)) AS gap, sum(1 / n) AS noise
    FROM cells
    GROUP BY ALL
    HAVING count(*) = 2
), base AS (
    FROM gaps WHERE purchase_month < '2018-01' ORDER BY purchase_month DESC LIMIT 1
)
SELECT gaps.purchase_month, gaps.purchase_month IS NOT DISTINCT FROM base.purchase_month AS is_base, gaps.gap,
    gaps.gap - base.gap AS effect,
    if(is_base, NULL, sqrt((gaps.noise + base.noise) * (SELECT sum(squares) / nullif(sum(n - 1), 0) FROM cells)))
        AS std_error
FROM gaps LEFT JOIN base ON true
