SELECT DISTINCT ON (order_id) * EXCLUDE (payment_sequential)
FROM order_payments
ORDER BY order_id, payment_value DESC NULLS LAST, payment_sequential
