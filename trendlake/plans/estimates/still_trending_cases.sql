-- The rows of `predict_still_trending`, without the probability.
WITH days AS (SELECT DISTINCT video_id, obs_date FROM {{observations}})
SELECT today.*, tomorrow.video_id IS NOT NULL AS stayed
FROM days today
LEFT JOIN days tomorrow ON tomorrow.video_id = today.video_id AND tomorrow.obs_date = today.obs_date + 1
WHERE today.obs_date BETWEEN DATE '2024-03-11' AND DATE '2024-03-13'
