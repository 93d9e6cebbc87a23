-- The rows of `estimate_hidden_likes`, without the estimate.
SELECT video_id, if(likecount > 0, 'holdout', 'hidden') AS role, viewcount, likecount
FROM {{latest_observations}}
JOIN (SELECT video_id, min(observed_at) AS first_seen FROM {{observations}} GROUP BY ALL) USING (video_id)
WHERE viewcount > 0 AND (coalesce(likecount, 0) <= 0 OR first_seen >= TIMESTAMP '2024-03-11')
