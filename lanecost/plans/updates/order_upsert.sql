SELECT *, NULL::BIGINT AS last_update_id, 'kept' AS merge_action
FROM market_orders ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, received_at), update_id AS last_update_id,
    if(order_id IN (SELECT order_id FROM market_orders), 'updated', 'inserted') AS merge_action
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
