WITH segments AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER life) AS gap, lead(views) OVER life AS next_views
    FROM {{hourly_views}}
    WINDOW life AS (PARTITION BY video_id ORDER BY hour)
)
SELECT video_id, hour, views::DOUBLE AS views, false AS interpolated FROM segments
UNION ALL
SELECT video_id, hour + to_hours(step), views + (next_views - views)::DOUBLE * step / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM segments WHERE gap <= 24)
