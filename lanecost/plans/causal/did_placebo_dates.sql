-- uses: did_items
WITH early AS (
    FROM did_items WHERE price IS NOT NULL AND purchase_ts < TIMESTAMP '2018-01-01'
), dates AS (
    SELECT DISTINCT date_trunc('month', purchase_ts)::DATE AS placebo_date
    FROM early
    WHERE purchase_month > (SELECT min(purchase_month) FROM early)
), cells AS (
    SELECT placebo_date, treated, (purchase_ts >= placebo_date)::INT AS later, count(*) AS n, avg(price) AS mean,
        count(*) * var_pop(price) AS squares
    FROM dates, early
    GROUP BY ALL
)
SELECT placebo_date, sum(n * treated * (1 - later))::BIGINT AS treated_pre,
    sum(n * treated * later)::BIGINT AS treated_post,
    if(count(*) = 4, sum(if(treated = later, mean, -mean)), NULL) AS effect,
    if(count(*) = 4 AND sum(squares) > 0, sqrt(sum(squares) / (sum(n) - 4) * sum(1 / n)), NULL) AS std_error,
    effect / std_error AS t_value
FROM cells
GROUP BY placebo_date
