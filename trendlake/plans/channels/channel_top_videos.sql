WITH peaks AS (
    SELECT channel, video_id, max(viewcount) AS peak_views, sum(max(viewcount)) OVER (PARTITION BY channel) AS total
    FROM bronze_observations
    WHERE video_id IS NOT NULL AND channel IS NOT NULL AND viewcount IS NOT NULL
    GROUP BY channel, video_id
)
SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY peak_views DESC, video_id) AS rank,
       video_id, peak_views, CASE WHEN total > 0 THEN peak_views / total END AS view_share
FROM peaks
QUALIFY rank <= 3
