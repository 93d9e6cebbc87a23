SELECT * FROM {{message_fields}} WHERE video_id IS NOT NULL
EXCEPT
SELECT * EXCLUDE (processing_time) FROM bronze_observations
