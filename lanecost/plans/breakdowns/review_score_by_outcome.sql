-- uses: clean_orders, parsed_times
WITH scores AS (
    SELECT DISTINCT ON (order_id) order_id, try_cast(review_score AS INT) AS score
    FROM order_reviews LEFT JOIN parsed_times ON text = review_creation_date
    WHERE regexp_full_match(review_score, '[1-5]')
    ORDER BY order_id, moment DESC NULLS LAST, review_score
)
SELECT
    CASE
        WHEN order_status = 'canceled' THEN 'cancelled'
        WHEN delivered_ts IS NULL OR estimated_ts IS NULL THEN 'unknown'
        WHEN delivered_ts >= estimated_ts + INTERVAL 24 HOURS THEN 'delayed'
        ELSE 'on_time'
    END AS outcome,
    count(*) AS order_count, count(score) AS reviewed_orders, avg(score) AS avg_score,
    avg((score <= 2)::INT) AS low_score_share
FROM clean_orders LEFT JOIN scores USING (order_id)
GROUP BY ALL
