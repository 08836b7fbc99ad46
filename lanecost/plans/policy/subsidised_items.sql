-- uses: processed_orders, fact_overview
SELECT order_id, order_item_id, seller_id, product_category_name, customer_state, price, is_problem_order,
    assumed_freight
FROM processed_orders, fact_overview
WHERE freight_value = 0 AND price < 80
