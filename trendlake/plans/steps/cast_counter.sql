SELECT poll_id, chart_position,
       CASE WHEN view_text IS NOT NULL THEN viewcount END AS viewcount,
       CASE WHEN like_text IS NOT NULL THEN likecount END AS likecount
FROM {{poll_items}}
