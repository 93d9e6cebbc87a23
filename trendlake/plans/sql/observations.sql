-- The Bronze rows that have a video, a time and a view count.
SELECT *, date_trunc('hour', observed_at) AS hour, observed_at::DATE AS obs_date
FROM {{timed_bronze}}
WHERE video_id IS NOT NULL AND viewcount IS NOT NULL AND observed_at IS NOT NULL
