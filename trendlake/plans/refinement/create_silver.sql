SELECT video_id, title, channel, published AS published_at, viewcount, likecount, ingested_at, processing_time,
       TIMESTAMP '2024-03-15' AS ingestion_time
FROM {{timed_bronze}}
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY observed_at, viewcount, likecount, title, channel, published, processing_time, ingested_at) = 1
