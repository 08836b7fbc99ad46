-- uses: one_hot_features
-- Compares all pairs, which is only practical on small tables.
WITH problems AS (FROM one_hot_features WHERE is_problem_order = 1)
SELECT order_id, order_item_id,
    row_number() OVER (
        PARTITION BY order_id, order_item_id ORDER BY gap, neighbour_order_id, neighbour_item_id
    )::INT AS neighbour_rank,
    neighbour_order_id, neighbour_item_id, gap
FROM (
    SELECT a.order_id, a.order_item_id, b.order_id AS neighbour_order_id, b.order_item_id AS neighbour_item_id,
        sqrt(
            len(a.hot_positions) + len(b.hot_positions) - 2 * len(list_intersect(a.hot_positions, b.hot_positions))
            + pow(a.distance_km - b.distance_km, 2) + pow(a.price - b.price, 2)
            + pow(a.freight_value - b.freight_value, 2) + pow(a.payment_installments - b.payment_installments, 2)
            + pow(a.order_month - b.order_month, 2)
        ) AS gap
    FROM problems AS a JOIN problems AS b ON a.order_id != b.order_id OR a.order_item_id != b.order_item_id
)
QUALIFY neighbour_rank <= 5
