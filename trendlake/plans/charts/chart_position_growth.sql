WITH video_hours AS (
    SELECT video_id, date_trunc('hour', fetched_at) AS hour, min(chart_position) AS best, max(viewcount) AS views
    FROM {{poll_items}}
    WHERE viewcount > 0
    GROUP BY ALL
)
SELECT this.best AS chart_position, count(*) AS video_hours, median(later.views / this.views - 1) AS median_growth
FROM video_hours this
JOIN video_hours later ON later.video_id = this.video_id AND later.hour = this.hour + INTERVAL 1 HOUR
GROUP BY ALL
