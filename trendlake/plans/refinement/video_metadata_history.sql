WITH moments AS (
    SELECT video_id, observed_at, title, channel
    FROM {{timed_bronze}}
    WHERE video_id IS NOT NULL AND observed_at IS NOT NULL AND title IS NOT NULL AND channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, observed_at ORDER BY title DESC, channel DESC) = 1
), changes AS (
    SELECT *
    FROM moments
    WINDOW life AS (PARTITION BY video_id ORDER BY observed_at)
    QUALIFY title IS DISTINCT FROM lag(title) OVER life OR channel IS DISTINCT FROM lag(channel) OVER life
)
SELECT video_id, row_number() OVER life AS version_no, title, channel,
       observed_at AS valid_from, lead(observed_at) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY video_id ORDER BY observed_at)
