SELECT channel, channel_id, count(DISTINCT video_id) AS videos, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) OVER (PARTITION BY channel) AS sharing_channels
FROM {{poll_items}}
WHERE video_id IS NOT NULL AND channel IS NOT NULL AND channel_id IS NOT NULL
GROUP BY channel, channel_id
QUALIFY sharing_channels > 1
