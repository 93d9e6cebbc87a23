SELECT channel, time_bucket(INTERVAL 2 HOUR, observed_at) - to_hours(hours_back) AS window_start,
       count(*) AS observations, count(DISTINCT video_id) AS videos, max(viewcount) AS max_views
FROM (SELECT *, unnest([0, 2, 4]) AS hours_back FROM {{observations}})
WHERE channel IS NOT NULL
GROUP BY ALL
