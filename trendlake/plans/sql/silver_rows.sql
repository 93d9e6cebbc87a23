-- Silver, with its timestamps in UTC and without a zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(published_at)) AS published_at,
    make_timestamp(epoch_us(processing_time)) AS processing_time,
    make_timestamp(epoch_us(ingestion_time)) AS ingestion_time)
FROM silver_videos
