SELECT channel, max(viewcount) AS max_views, avg(likecount) AS avg_likes, count(video_id) AS video_count
FROM silver_videos
GROUP BY channel
