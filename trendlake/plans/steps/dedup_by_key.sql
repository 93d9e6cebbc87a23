SELECT *
FROM {{bronze_rows}}
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY processing_time, title, channel, published_at, viewcount, likecount, ingested_at) = 1
