WITH listed AS (
    SELECT fetched_at::DATE AS poll_date, coalesce(category, 'unknown') AS category, video_id, channel_id,
           count(*) OVER (PARTITION BY fetched_at::DATE) AS day_slots
    FROM {{poll_items}}
    WHERE video_id IS NOT NULL
)
SELECT poll_date, category, count(*) AS slots, count(DISTINCT video_id) AS videos,
       count(DISTINCT channel_id) AS channels, if(category IS NULL, 1, count(*) / max(day_slots)) AS slot_share
FROM listed
GROUP BY ROLLUP (poll_date, category)
