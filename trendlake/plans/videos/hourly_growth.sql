SELECT date_trunc('hour', published_at) AS hour, video_id, max(viewcount) AS max_views_hour
FROM {{silver_rows}}
GROUP BY ALL
