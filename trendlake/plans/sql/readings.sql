SELECT video_id, observed_at, max(viewcount) AS views
FROM {{observations}}
GROUP BY ALL
