SELECT msg_partition, msg_offset, video_id, title, channel, published_at, viewcount, likecount, ingested_at
FROM {{decoded_messages}}
QUALIFY (msg_offset <= max(msg_offset) FILTER (msg_timestamp < TIMESTAMP '2024-03-15')
                       OVER (PARTITION BY msg_partition)) IS NOT TRUE
