SELECT chart_position, id AS video_id, title, channeltitle AS channel, publishedat AS published_at,
       try_cast(regexp_extract(trim(coalesce(viewcount, '0')), '^[+-]?\d+$') AS BIGINT) AS viewcount,
       try_cast(regexp_extract(trim(coalesce(likecount, '0')), '^[+-]?\d+$') AS BIGINT) AS likecount
FROM {{item_texts}}
