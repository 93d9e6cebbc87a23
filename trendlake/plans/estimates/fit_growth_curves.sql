WITH points AS (
    SELECT video_id, ln(date_diff('second', published, observed_at) / 3600) AS x, ln(views) AS y
    FROM {{readings}} JOIN {{publications}} USING (video_id)
    WHERE observed_at > published AND views > 0
)
SELECT video_id, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY video_id
HAVING count(*) >= 5
