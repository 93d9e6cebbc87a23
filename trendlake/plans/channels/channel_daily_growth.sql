WITH owners AS (
    SELECT video_id, channel
    FROM {{observations}}
    WHERE channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY observed_at DESC, channel DESC) = 1
), days AS (
    SELECT channel, obs_date, count(*) AS videos, sum(views_gained)::BIGINT AS views_gained
    FROM {{daily_gains}} JOIN owners USING (video_id)
    GROUP BY ALL
)
SELECT *, (sum(views_gained) OVER last_week)::BIGINT AS views_gained_7d
FROM days
WINDOW last_week AS (PARTITION BY channel ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
