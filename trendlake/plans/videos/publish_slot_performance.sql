WITH videos AS (
    SELECT isodow(published_at)::INT AS publish_weekday, hour(published_at)::INT AS publish_hour, viewcount
    FROM {{silver_rows}}
    WHERE video_id IS NOT NULL AND published_at IS NOT NULL AND viewcount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY viewcount DESC, published_at) = 1
)
SELECT publish_weekday, publish_hour, count(*) AS videos, avg(viewcount) AS avg_views,
       median(viewcount::DOUBLE) AS median_views
FROM videos
GROUP BY CUBE (publish_weekday, publish_hour)
