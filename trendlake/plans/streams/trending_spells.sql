WITH gaps AS (
    SELECT *,
           observed_at >= lag(observed_at) OVER (PARTITION BY video_id ORDER BY observed_at) + INTERVAL 3 HOUR AS opens
    FROM (SELECT video_id, observed_at, count(*) AS copies, max(viewcount) AS views FROM {{observations}} GROUP BY ALL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY video_id ORDER BY observed_at) AS spell FROM gaps
)
SELECT video_id, min(observed_at) AS spell_start, max(observed_at) AS spell_end,
       sum(copies)::BIGINT AS observations, max(views) AS peak_views
FROM numbered
GROUP BY video_id, spell
