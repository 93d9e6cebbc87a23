SELECT *
FROM (
    SELECT msg_partition, msg_offset,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'malformed'
                WHEN coalesce(video_id, '') = '' THEN 'no_video_id'
                WHEN coalesce(viewcount, -1) < 0 OR coalesce(likecount, -1) < 0 THEN 'bad_counter'
                WHEN observed_at IS NULL THEN 'bad_ingested_at'
                WHEN published IS NULL THEN 'bad_published_at' END AS reason
    FROM {{decoded_messages}})
WHERE reason IS NOT NULL
