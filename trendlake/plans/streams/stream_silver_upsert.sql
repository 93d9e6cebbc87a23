SELECT video_id, title, channel, published AS published_at, viewcount, likecount, observed_at
FROM {{decoded_messages}}
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY observed_at DESC, viewcount DESC, likecount DESC, title DESC, channel DESC, published DESC) = 1
