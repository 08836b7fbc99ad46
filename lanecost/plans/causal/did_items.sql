-- uses: processed_orders
-- The facts with their arm, period and month, and each price's residual from its cell's mean.
SELECT *, price - avg(price) OVER cell AS residual, count(price) OVER cell AS cell_size
FROM (
    SELECT *, if(freight_value = 0, 1, 0) AS treated, if(purchase_ts >= TIMESTAMP '2018-01-01', 1, 0) AS post,
        strftime(purchase_ts, '%Y-%m') AS purchase_month
    FROM processed_orders
)
WINDOW cell AS (PARTITION BY treated, post)
