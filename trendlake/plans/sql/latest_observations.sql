SELECT *
FROM {{observations}}
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY observed_at DESC, viewcount DESC, likecount DESC, channel DESC) = 1
