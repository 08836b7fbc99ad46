-- Every readable time text of the input tables with the timestamp that it stands for.
WITH texts AS (
    SELECT unnest([order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM market_orders
    UNION
    SELECT unnest([order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date])
    FROM order_updates
    UNION
    SELECT review_creation_date FROM order_reviews
), pieces AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)? *$',
        ['ymd', 'h', 'm', 's', 'side', 'zh', 'zm']
    ) AS p
    FROM texts
), numbers AS (
    SELECT text, try_cast(p.ymd AS DATE) AS ymd, ('0' || p.h)::INT AS h, ('0' || p.m)::INT AS m, ('0' || p.s)::INT AS s,
        if(p.side = '-', -1, 1) AS side, ('0' || p.zh)::INT AS zh, ('0' || p.zm)::INT AS zm
    FROM pieces
)
SELECT text, ymd::TIMESTAMP + to_seconds(3600 * (h - side * zh) + 60 * (m - side * zm) + s) AS moment
FROM numbers
WHERE year(ymd) > 0 AND h < 24 AND m < 60 AND s < 60 AND zh < 15 AND zm < 60
