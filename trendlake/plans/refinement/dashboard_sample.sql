WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM (SELECT video_id, min(obs_date) AS cohort_date FROM {{observations}} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY cohort_date ORDER BY sha256(video_id)) <= 20
)
SELECT video_id, hour, views AS max_views_hour, cohort_date, cohort_size / least(cohort_size, 20) AS sample_weight
FROM {{hourly_views}} JOIN chosen USING (video_id)
