WITH fields AS (
    SELECT msg_partition, msg_offset, reason, lower(json_key) AS name, place, body ->> ('/' || json_key) AS text
    FROM (
        SELECT *, unnest(json_keys(body)) AS json_key, generate_subscripts(json_keys(body), 1) AS place
        FROM {{decoded_messages}} JOIN {{quarantine_messages}} USING (msg_partition, msg_offset))
), texts AS (
    SELECT msg_partition, msg_offset, reason, map(list(name), list(text)) AS field
    FROM (
        SELECT * FROM fields
        QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, name ORDER BY place) = 1)
    GROUP BY ALL
), repaired AS (
    SELECT msg_partition, msg_offset, reason,
           field['video_id'] AS video_id, field['title'] AS title, field['channel'] AS channel,
           CASE WHEN regexp_matches(field['published_at'], 'T.*(Z|[+-]\d\d:\d\d)$')
                THEN strftime(make_timestamp(epoch_us(try_cast(field['published_at'] AS TIMESTAMPTZ))),
                              '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
           try_cast(regexp_extract(field['viewcount'], '^(\d+)(\.0+)?$', 1) AS BIGINT) AS viewcount,
           try_cast(regexp_extract(field['likecount'], '^(\d+)(\.0+)?$', 1) AS BIGINT) AS likecount,
           replace(field['ingested_at'], 'T', ' ') AS ingested_at
    FROM texts
)
SELECT *
FROM repaired
WHERE video_id <> '' AND published_at IS NOT NULL AND viewcount IS NOT NULL AND likecount IS NOT NULL
  AND strftime(try_strptime(ingested_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ingested_at
