-- Every message with its JSON `body`, which is null unless it is a complete object, and the body's fields.
WITH bodies AS (
    SELECT msg_partition, msg_offset, msg_value, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
), fields AS (
    SELECT *,
           body ->> 'video_id' AS video_id,
           body ->> 'title' AS title,
           body ->> 'channel' AS channel,
           body ->> 'published_at' AS published_at,
           try_cast(regexp_extract(json_extract(body, 'viewCount'), '^-?\d+$') AS BIGINT) AS viewcount,
           try_cast(regexp_extract(json_extract(body, 'likeCount'), '^-?\d+$') AS BIGINT) AS likecount,
           body ->> 'ingested_at' AS ingested_at,
           try_cast(regexp_extract(json_extract(body, 'commentCount'), '^-?\d+$') AS BIGINT) AS commentcount,
           try_cast(regexp_extract(json_extract(body, 'chart_id'), '^-?\d+$') AS BIGINT) AS chart_id,
           try_strptime(body ->> 'ingested_at', '%Y-%m-%d %H:%M:%S') AS seen,
           try_strptime(body ->> 'published_at', '%Y-%m-%dT%H:%M:%SZ') AS born
    FROM bodies
)
SELECT * EXCLUDE (seen, born),
       CASE WHEN strftime(seen, '%Y-%m-%d %H:%M:%S') = ingested_at THEN seen END AS observed_at,
       CASE WHEN strftime(born, '%Y-%m-%dT%H:%M:%SZ') = published_at THEN born END AS published
FROM fields
