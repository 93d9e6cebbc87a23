SELECT *, max_views_hour - lag(max_views_hour) OVER life AS view_delta,
       date_diff('hour', lag(hour) OVER life, hour) AS hours_elapsed
FROM (
    SELECT video_id, date_trunc('hour', observed_at) AS hour, max(viewcount) AS max_views_hour
    FROM {{timed_bronze}}
    WHERE video_id IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY ALL)
WINDOW life AS (PARTITION BY video_id ORDER BY hour)
