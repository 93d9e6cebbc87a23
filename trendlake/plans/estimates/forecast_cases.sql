-- The rows of `forecast_views`, without the forecast.
WITH hours AS {{hourly_views}}
SELECT this.video_id, this.hour, this.views, ahead.views AS actual_views
FROM hours this
JOIN hours past ON past.video_id = this.video_id AND past.hour = this.hour - INTERVAL 1 HOUR
LEFT JOIN hours ahead ON ahead.video_id = this.video_id AND ahead.hour = this.hour + INTERVAL 6 HOUR
WHERE this.hour >= TIMESTAMP '2024-03-11'
