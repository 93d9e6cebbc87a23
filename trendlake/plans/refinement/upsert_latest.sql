WITH candidates AS (
    SELECT video_id, title, channel, published_at, viewcount, likecount,
           CASE WHEN strftime(seen, '%Y-%m-%d %H:%M:%S') = ingested_at THEN seen END AS observed_at, true AS in_target
    FROM (SELECT *, try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S') AS seen FROM {{silver_rows}})
    UNION ALL
    SELECT video_id, title, channel, published, viewcount, likecount, observed_at, false FROM {{timed_bronze}}
)
SELECT * EXCLUDE (in_target),
       CASE WHEN NOT bool_or(in_target) OVER (PARTITION BY video_id) THEN 'inserted'
            WHEN in_target THEN 'kept'
            ELSE 'updated' END AS outcome
FROM candidates
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY observed_at DESC, viewcount DESC, likecount DESC, title DESC, channel DESC, published_at DESC,
             in_target DESC) = 1
