WITH best AS (
    SELECT *
    FROM {{observations}}
    QUALIFY row_number() OVER (PARTITION BY video_id, hour ORDER BY viewcount DESC, likecount DESC, title DESC) = 1
)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY viewcount DESC, likecount DESC, video_id) AS rank,
       video_id, title, viewcount, likecount
FROM best
QUALIFY rank <= 10
