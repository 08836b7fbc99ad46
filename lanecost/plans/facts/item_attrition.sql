-- uses: master_table, model_frame
WITH judged AS (
    SELECT i.price,
        CASE
            WHEN i.order_id NOT IN (SELECT order_id FROM market_orders) THEN 'no_order'
            WHEN m.order_id IS NULL THEN 'no_purchase_time'
            WHEN customer_lat + customer_lng IS NULL OR abs(customer_lat) > 90 THEN 'customer_unlocated'
            WHEN seller_lat + seller_lng IS NULL OR abs(seller_lat) > 90 THEN 'seller_unlocated'
            WHEN f.order_id IS NULL THEN 'missing_feature'
            ELSE 'modelled'
        END AS outcome
    FROM order_items AS i
    LEFT JOIN master_table AS m ON m.order_id = i.order_id AND m.order_item_id = i.order_item_id
    LEFT JOIN model_frame AS f ON f.order_id = i.order_id AND f.order_item_id = i.order_item_id
)
SELECT outcome, count(judged.outcome) AS item_count,
    item_count / (SELECT greatest(count(*), 1) FROM order_items) AS item_share,
    coalesce(sum(price), 0) AS price_total
FROM unnest(['no_order', 'no_purchase_time', 'customer_unlocated', 'seller_unlocated', 'missing_feature', 'modelled'])
    AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
