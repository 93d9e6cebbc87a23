WITH counts AS (
    SELECT obs_date, term, count(DISTINCT video_id) AS videos
    FROM (SELECT obs_date, video_id, unnest(regexp_extract_all(lower(title), '\p{L}+')) AS term FROM {{observations}})
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(yesterday.videos, 0) AS previous_videos
    FROM counts today
    LEFT JOIN counts yesterday ON yesterday.term = today.term AND yesterday.obs_date = today.obs_date - 1
)
SELECT obs_date, row_number() OVER (PARTITION BY obs_date ORDER BY videos - previous_videos DESC, term) AS rank,
       term, videos, previous_videos
FROM compared
WHERE videos > previous_videos
QUALIFY rank <= 20
