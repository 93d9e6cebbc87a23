SELECT video_id, hour, count(*) AS observations, min(viewcount) AS min_views, max(viewcount) AS max_views,
       max(likecount) AS max_likes
FROM {{observations}}
GROUP BY ALL
