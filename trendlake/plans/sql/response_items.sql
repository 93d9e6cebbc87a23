-- The message fields of every item in a successful, readable response.
SELECT response_id, chart_id, fetched_at,
       item ->> '$.id' AS video_id,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.channelTitle' AS channel,
       item ->> '$.snippet.publishedAt' AS published_at,
       try_cast(regexp_extract(coalesce(item ->> '$.statistics.viewCount', '0'), '^[+-]?\d+$') AS BIGINT) AS viewcount,
       try_cast(regexp_extract(coalesce(item ->> '$.statistics.likeCount', '0'), '^[+-]?\d+$') AS BIGINT) AS likecount,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS ingested_at
FROM (
    SELECT * EXCLUDE (body), unnest(json_extract(body, '$.items[*]')) AS item
    FROM {{response_bodies}}
    WHERE http_status = 200)
