SELECT video_id, title, channel, published_at, viewcount, likecount, ingested_at,
       if(msg_timestamp < TIMESTAMP '2024-03-16', TIMESTAMP '2024-03-16', TIMESTAMP '2024-03-18') AS processing_time
FROM {{decoded_messages}}
