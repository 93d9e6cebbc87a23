WITH listed AS (
    SELECT category, video_id, tags FROM {{poll_items}} WHERE video_id IS NOT NULL AND category IS NOT NULL
), counts AS (
    SELECT category, lower(trim(raw_tag, ' ')) AS tag, count(DISTINCT video_id) AS videos
    FROM (SELECT category, video_id, unnest(tags) AS raw_tag FROM listed)
    GROUP BY ALL
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY videos DESC, tag) AS rank,
       tag, videos, videos / total AS video_share
FROM counts JOIN (SELECT category, count(DISTINCT video_id) AS total FROM listed GROUP BY ALL) USING (category)
WHERE tag <> ''
QUALIFY rank <= 10
