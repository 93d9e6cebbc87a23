SELECT video_id,
       count(*) FILTER (layer = 'topic') AS topic_rows,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       CASE WHEN video_id IS NULL THEN 'no_id'
            WHEN silver_rows > 1 THEN 'doubled'
            WHEN silver_rows = 1 THEN 'refined'
            WHEN bronze_rows > 0 THEN 'awaiting_silver'
            ELSE 'awaiting_bronze' END AS status
FROM (
    SELECT video_id, 'topic' AS layer FROM {{decoded_messages}}
    UNION ALL SELECT video_id, 'bronze' FROM bronze_observations
    UNION ALL SELECT video_id, 'silver' FROM silver_videos)
GROUP BY video_id
