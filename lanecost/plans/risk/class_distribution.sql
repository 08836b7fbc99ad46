-- uses: model_frame
SELECT is_problem_order, count(*) AS item_count, count(*) / (SELECT count(*) FROM model_frame) AS item_share
FROM model_frame
GROUP BY is_problem_order
