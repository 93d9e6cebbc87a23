-- The polls, with their timestamp in UTC and without a zone.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
FROM chart_polls
