SELECT DISTINCT * FROM {{message_fields}} WHERE video_id IS NOT NULL
