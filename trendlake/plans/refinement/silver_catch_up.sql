SELECT video_id, title, channel, published AS published_at, viewcount, likecount, ingested_at, processing_time,
       (processing_time::DATE + 1)::TIMESTAMP AS ingestion_time
FROM {{timed_bronze}}
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY processing_time::DATE,
             observed_at, viewcount, likecount, title, channel, published, processing_time, ingested_at) = 1
