WITH channels AS (
    SELECT channel, count(*) AS videos, count(*) FILTER (rated) AS rated_videos, sum(viewcount)::BIGINT AS total_views,
           sum(likecount) FILTER (rated) / sum(viewcount) FILTER (rated) AS like_rate
    FROM (SELECT *, viewcount > 0 AND likecount > 0 AS rated FROM {{latest_observations}})
    WHERE channel IS NOT NULL
    GROUP BY channel
)
SELECT *, CASE WHEN like_rate IS NOT NULL THEN rank() OVER (ORDER BY like_rate DESC) END AS rank
FROM channels
