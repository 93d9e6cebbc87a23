SELECT video_id, stored_views, observed_at AS last_seen, viewcount AS latest_views,
       viewcount - stored_views AS views_behind,
       CASE WHEN viewcount > 0 THEN stored_views / viewcount END AS stored_share
FROM {{latest_observations}}
JOIN (SELECT video_id, max(viewcount) AS stored_views FROM silver_videos GROUP BY ALL) USING (video_id)
WHERE stored_views IS NOT NULL
