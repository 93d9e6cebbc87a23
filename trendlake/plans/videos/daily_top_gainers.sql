WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY views_gained DESC, video_id) AS rank
    FROM {{daily_gains}}
)
SELECT today.obs_date, today.rank, today.video_id, today.views_gained, yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday ON yesterday.video_id = today.video_id AND yesterday.obs_date = today.obs_date - 1
WHERE today.rank <= 10
