WITH aged AS (
    SELECT *, date_diff('second', min(observed_at) OVER (PARTITION BY video_id), observed_at) / 3600 AS age
    FROM {{readings}}
), marks AS (
    SELECT video_id, max(views) FILTER (age = 0) AS v0, max(views) FILTER (age <= 3) AS v3,
           max(views) FILTER (age <= 6) AS v6, max(views) FILTER (age <= 9) AS v9, max(views) FILTER (age <= 12) AS v12
    FROM aged
    GROUP BY video_id
    HAVING max(age) >= 12
)
SELECT video_id, (v3 - v0) / (v12 - v0) AS share_3h, (v6 - v0) / (v12 - v0) AS share_6h,
       (v9 - v0) / (v12 - v0) AS share_9h
FROM marks
WHERE v12 > v0
