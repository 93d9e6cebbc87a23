SELECT video_id, min(msg_timestamp) AS first_message_at, count(*) AS messages
FROM {{decoded_messages}}
ANTI JOIN (SELECT video_id FROM bronze_observations UNION SELECT video_id FROM silver_videos) USING (video_id)
WHERE video_id IS NOT NULL
GROUP BY video_id
