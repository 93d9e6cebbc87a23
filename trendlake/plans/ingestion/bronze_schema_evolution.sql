SELECT video_id, title, channel, published_at, viewcount, likecount, ingested_at,
       CASE WHEN msg_timestamp >= TIMESTAMP '2024-03-16' THEN commentcount END AS commentcount,
       CASE WHEN msg_timestamp >= TIMESTAMP '2024-03-16' THEN chart_id END AS chart_id
FROM {{decoded_messages}}
