WITH arrivals AS (
    SELECT video_id, chart_id, date_trunc('second', min(fetched_at)) AS arrival
    FROM {{poll_items}}
    WHERE video_id IS NOT NULL
    GROUP BY ALL
), lags AS (
    SELECT first(chart_id) OVER video AS origin_chart, chart_id AS reached_chart,
           date_diff('second', first(arrival) OVER video, arrival) AS seconds
    FROM arrivals
    WINDOW video AS (PARTITION BY video_id ORDER BY arrival, chart_id)
)
SELECT origin_chart, reached_chart, count(*) AS videos, median(seconds::DOUBLE) AS median_lag_seconds
FROM lags
WHERE origin_chart <> reached_chart
GROUP BY ALL
