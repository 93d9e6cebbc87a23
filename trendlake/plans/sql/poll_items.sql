-- Every item of every poll, with its leaves as columns.
SELECT poll_id, chart_position::INT AS chart_position, chart_id, fetched_at, item.id AS video_id,
       item.snippet.title AS title, item.snippet.channeltitle AS channel, item.snippet.publishedat AS published_at,
       item.snippet.channelid AS channel_id, item.snippet.categoryid AS category, item.snippet.tags AS tags,
       item.statistics.viewcount AS view_text, item.statistics.likecount AS like_text,
       try_cast(regexp_extract(coalesce(view_text, '0'), '^[+-]?\d+$') AS BIGINT) AS viewcount,
       try_cast(regexp_extract(coalesce(like_text, '0'), '^[+-]?\d+$') AS BIGINT) AS likecount
FROM (
    SELECT poll_id, chart_id, fetched_at,
           unnest(chart_items) AS item, generate_subscripts(chart_items, 1) AS chart_position
    FROM {{poll_rows}})
