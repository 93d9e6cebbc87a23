-- Bronze, with its timestamp in UTC and without a zone.
SELECT * REPLACE (make_timestamp(epoch_us(processing_time)) AS processing_time)
FROM bronze_observations
