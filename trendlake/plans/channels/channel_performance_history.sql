SELECT runs.channel, run_time, max(viewcount) AS max_views, avg(likecount) AS avg_likes, count(video_id) AS video_count
FROM (SELECT DISTINCT channel, ingestion_time AS run_time FROM {{silver_rows}}) runs
JOIN {{silver_rows}} videos ON videos.channel IS NOT DISTINCT FROM runs.channel AND ingestion_time <= run_time
GROUP BY ALL
