WITH videos AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM (SELECT video_id, min(obs_date) AS cohort_date FROM {{observations}} GROUP BY ALL)
)
SELECT cohort_date, (obs_date - cohort_date)::INT AS days_later, count(DISTINCT video_id) AS active_videos,
       cohort_size, active_videos / cohort_size AS retention
FROM {{observations}} JOIN videos USING (video_id)
GROUP BY cohort_date, days_later, cohort_size
