-- uses: request_levels, category_vocabulary
SELECT feature, level, count(*) AS request_count,
    count(*) / (SELECT count(DISTINCT request_id) FROM score_requests) AS request_share,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM request_levels ANTI JOIN category_vocabulary USING (feature, level)
GROUP BY feature, level
