WITH targets AS (
    SELECT video_id, age_hours, published + to_hours(age_hours) AS target
    FROM (SELECT *, unnest([6, 24, 72]) AS age_hours FROM {{publications}})
)
SELECT targets.video_id, age_hours, observed_at, views
FROM targets
LEFT JOIN {{readings}} seen
    ON seen.video_id = targets.video_id AND observed_at BETWEEN target - INTERVAL 3 HOUR AND target
QUALIFY row_number() OVER (PARTITION BY targets.video_id, age_hours ORDER BY observed_at DESC) = 1
