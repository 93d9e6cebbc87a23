SELECT *, lag(observed_at) OVER life AS previous_at, lag(views) OVER life AS previous_views,
       max(views) OVER (life ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_peak
FROM {{readings}}
WINDOW life AS (PARTITION BY video_id ORDER BY observed_at)
QUALIFY views < previous_views
