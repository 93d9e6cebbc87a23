-- Every item of every readable response, whatever its status, with its leaves as text.
SELECT chart_position::INT AS chart_position, item ->> '$.id' AS id, item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.channelTitle' AS channeltitle, item ->> '$.snippet.publishedAt' AS publishedat,
       item ->> '$.statistics.viewCount' AS viewcount, item ->> '$.statistics.likeCount' AS likecount
FROM (
    SELECT unnest(items) AS item, generate_subscripts(items, 1) AS chart_position
    FROM (SELECT json_extract(body, '$.items[*]') AS items FROM {{response_bodies}}))
