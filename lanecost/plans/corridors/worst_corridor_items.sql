-- uses: processed_orders, worst_corridors
SELECT order_id, order_item_id, product_category_name, customer_state, purchase_ts, price, freight_value,
    cost_pct_of_order, is_problem_order
FROM processed_orders SEMI JOIN worst_corridors USING (product_category_name, customer_state)
