SELECT video_id, title, channel, published_at, viewcount, likecount, ingested_at,
       min(processing_time) AS processing_time, count(*) AS copies, observed_at::DATE AS obs_date
FROM {{timed_bronze}}
GROUP BY ALL
