WITH bills AS (
    SELECT order_id, sum(coalesce(round(price * 100), 0) + coalesce(round(freight_value * 100), 0)) AS billed
    FROM order_items
    GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(coalesce(round(payment_value * 100), 0)) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY ALL
)
SELECT order_id, coalesce(billed, 0)::BIGINT AS billed_cents, coalesce(paid, 0)::BIGINT AS paid_cents,
    paid_cents - billed_cents AS gap_cents,
    CASE
        WHEN billed IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN gap_cents > 100 THEN 'overpaid'
        WHEN gap_cents < -100 THEN 'underpaid'
    END AS finding
FROM bills FULL JOIN receipts USING (order_id)
WHERE finding IS NOT NULL
