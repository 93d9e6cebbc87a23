SELECT msg_partition, msg_offset, video_id, title, channel, published_at, viewcount, likecount, ingested_at
FROM {{decoded_messages}}
LEFT JOIN (SELECT * FROM {{saved_positions}} WHERE group_name = 'console') USING (msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
