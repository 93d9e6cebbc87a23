SELECT video_id, hour, max(viewcount) AS views
FROM {{observations}}
GROUP BY ALL
