SELECT video_id, observed_at::DATE AS obs_date, count(*) AS expired_rows,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       min(viewcount) AS min_views, max(viewcount) AS max_views, max(likecount) AS max_likes
FROM {{timed_bronze}}
WHERE processing_time < TIMESTAMP '2024-03-08'
GROUP BY ALL
