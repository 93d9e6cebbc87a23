WITH sightings AS (
    SELECT *, CASE WHEN strftime(born, '%Y-%m-%dT%H:%M:%SZ') = published_at THEN born END AS published
    FROM (SELECT *, try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS born FROM {{response_items}})
    WHERE video_id IS NOT NULL
)
SELECT date_trunc('hour', published) AS hour, video_id, viewcount AS max_views_hour
FROM sightings
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY ingested_at, viewcount, likecount, title, channel, published) = 1
