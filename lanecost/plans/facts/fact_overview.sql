-- uses: processed_orders
SELECT count(*) AS item_count,
    count(*) FILTER (freight_value = 0) AS free_items,
    count(*) FILTER (is_delayed = 1) AS delayed_items,
    count(*) FILTER (is_cancelled = 1) AS cancelled_items,
    min(purchase_ts) AS first_purchase,
    max(purchase_ts) AS last_purchase,
    greatest(floor((epoch(last_purchase) - epoch(first_purchase)) / 86400) / 30.4, 1) AS dataset_months,
    coalesce(avg(freight_value) FILTER (freight_value > 0), 20) AS assumed_freight
FROM processed_orders
