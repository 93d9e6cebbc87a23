WITH stored AS (
    SELECT 'bronze' AS layer, video_id, channel FROM bronze_observations
    UNION ALL
    SELECT 'silver', video_id, channel FROM silver_videos
), requested AS (
    SELECT channel FROM silver_videos WHERE channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1
), marked AS (
    SELECT *, named OR (video_id IS NOT NULL AND bool_or(named) OVER (PARTITION BY video_id)) AS erased
    FROM (SELECT *, coalesce(channel = (SELECT channel FROM requested), false) AS named FROM stored)
)
SELECT video_id,
       count(*) FILTER (layer = 'bronze' AND erased) AS bronze_erased,
       count(*) FILTER (layer = 'silver' AND erased) AS silver_erased,
       count(*) FILTER (layer = 'bronze' AND NOT erased) AS bronze_kept,
       count(*) FILTER (layer = 'silver' AND NOT erased) AS silver_kept,
       silver_kept AS leaderboard_kept
FROM marked
GROUP BY video_id
