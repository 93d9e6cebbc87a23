SELECT video_id, hour::DATE AS obs_date, sum(gain)::BIGINT AS views_gained
FROM (
    SELECT *, coalesce(views - lag(views) OVER (PARTITION BY video_id ORDER BY hour), 0) AS gain
    FROM {{hourly_views}})
GROUP BY ALL
