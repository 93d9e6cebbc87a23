WITH fields AS (
    SELECT msg_timestamp, json_key, json_type(body, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT msg_timestamp, body, unnest(json_keys(body)) AS json_key FROM {{decoded_messages}})
)
SELECT json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       json_key IN ('video_id', 'title', 'channel', 'published_at', 'viewCount', 'likeCount', 'ingested_at')
           AS in_schema
FROM fields
GROUP BY ALL
