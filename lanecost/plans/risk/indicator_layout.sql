-- uses: category_vocabulary
-- The position and name of every indicator, after the five numbers.
SELECT feature, level, feature || '_' || level AS indicator,
    4 + row_number() OVER (
        ORDER BY list_position(['payment_type', 'product_category_name', 'customer_state', 'seller_state'], feature),
            level
    )::INT AS slot
FROM category_vocabulary
WHERE position > 0
