-- uses: did_items
WITH weighted AS (
    SELECT *, if(treated = post, 1, -1) / cell_size AS weight FROM did_items WHERE price IS NOT NULL
), fit AS (
    SELECT count(*) AS n, if(count(DISTINCT (treated, post)) = 4, sum(weight * price), NULL) AS effect FROM weighted
), clusters AS (
    SELECT cluster_by, sum(weight * residual) AS influence
    FROM (
        SELECT weight, residual, unnest(['item', 'order', 'seller', 'customer_zip']) AS cluster_by,
            unnest([order_id || '/' || order_item_id, order_id, seller_id, customer_zip_code_prefix::VARCHAR]) AS member
        FROM weighted
    )
    GROUP BY cluster_by, member
)
SELECT cluster_by, count(*) AS cluster_count, effect,
    if(effect IS NOT NULL AND cluster_count > 1 AND n > 4,
        sqrt(sum(influence * influence) * cluster_count / (cluster_count - 1) * (n - 1) / (n - 4)), NULL) AS std_error,
    effect / nullif(std_error, 0) AS t_value
FROM clusters, fit
GROUP BY cluster_by, effect, n
