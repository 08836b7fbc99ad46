-- uses: did_items
SELECT treated, post, treated * post AS treated_post, count(order_id) AS item_count,
    sum(count(order_id)) OVER (PARTITION BY treated)::BIGINT AS arm_count,
    count(price) AS priced_items, avg(price) AS mean_price, var_pop(price) AS price_variance
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (treated, post)
LEFT JOIN did_items USING (treated, post)
GROUP BY treated, post
