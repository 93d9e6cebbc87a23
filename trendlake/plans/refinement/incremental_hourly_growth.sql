WITH growth AS (
    SELECT *, max_views_hour - lag(max_views_hour) OVER (PARTITION BY merged, video_id ORDER BY hour) AS view_delta
    FROM (
        SELECT true AS merged, video_id, hour, max(viewcount) AS max_views_hour FROM {{observations}} GROUP BY ALL
        UNION ALL
        SELECT false, video_id, hour, max(viewcount)
        FROM {{observations}}
        WHERE processing_time < TIMESTAMP '2024-03-14'
        GROUP BY ALL)
)
SELECT video_id, hour, fresh.max_views_hour, fresh.view_delta,
       if(stale.merged IS NULL, 'inserted', 'updated') AS outcome
FROM (SELECT * FROM growth WHERE merged) fresh
LEFT JOIN (SELECT * FROM growth WHERE NOT merged) stale USING (video_id, hour)
WHERE fresh.max_views_hour IS DISTINCT FROM stale.max_views_hour OR fresh.view_delta IS DISTINCT FROM stale.view_delta
