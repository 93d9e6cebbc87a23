SELECT channel, max(viewcount) AS max_views, avg(likecount) AS avg_likes, count(*) AS video_count
FROM {{latest_observations}}
GROUP BY channel
