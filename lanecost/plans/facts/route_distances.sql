-- uses: master_table
-- Vincenty's fixed-point iteration in its textbook form, as a check on the closed formula.
WITH RECURSIVE routes AS (
    SELECT seller_zip_code_prefix, customer_zip_code_prefix, count(*) AS item_count,
        any_value(abs(seller_lat) <= 90 AND abs(customer_lat) <= 90) AS on_earth,
        1 / 298.257223563::DOUBLE AS f,
        atan((1 - f) * tan(radians(any_value(seller_lat)))) AS u1,
        atan((1 - f) * tan(radians(any_value(customer_lat)))) AS u2,
        radians(any_value(customer_lng - seller_lng)) AS gap
    FROM master_table
    WHERE seller_lat + seller_lng + customer_lat + customer_lng IS NOT NULL
    GROUP BY seller_zip_code_prefix, customer_zip_code_prefix
), steps AS (
    SELECT *, 0 AS step, gap AS lam, 0::DOUBLE AS km FROM routes
    UNION ALL
    SELECT seller_zip_code_prefix, customer_zip_code_prefix, item_count, on_earth, f, u1, u2, gap, step + 1,
        gap + (1 - c) * f * sin_a * (sigma + c * sin_s * (mid + c * cos_s * (2 * mid * mid - 1))),
        6378.137 * (1 - f) * a * (sigma - b * sin_s * (mid + b / 4 * (
            cos_s * (2 * mid * mid - 1) - b / 6 * mid * (4 * sin_s * sin_s - 3) * (4 * mid * mid - 3))))
    FROM (
        SELECT *, 1 - sin_a * sin_a AS cos2_a,
            if(cos2_a = 0, 0, cos_s - 2 * sin(u1) * sin(u2) / cos2_a) AS mid,
            f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c,
            cos2_a * (1 / pow(1 - f, 2) - 1) AS uu,
            1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS a,
            uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS b
        FROM (
            SELECT *,
                sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS sin_s,
                sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cos_s,
                atan2(sin_s, cos_s) AS sigma,
                if(sin_s = 0, 0, cos(u1) * cos(u2) * sin(lam) / sin_s) AS sin_a
            FROM steps
            WHERE step < 10
        )
    )
)
SELECT seller_zip_code_prefix, customer_zip_code_prefix, item_count, if(on_earth, km, NULL) AS distance_km
FROM steps
WHERE step = 10
