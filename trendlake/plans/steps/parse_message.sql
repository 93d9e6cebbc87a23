SELECT msg_partition, msg_offset, body IS NOT NULL AS readable,
       video_id, title, channel, published_at, viewcount, likecount, ingested_at
FROM {{decoded_messages}}
