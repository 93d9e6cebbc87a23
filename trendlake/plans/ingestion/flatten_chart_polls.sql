SELECT poll_id, chart_position, chart_id, fetched_at, video_id, title, channel,
       CASE WHEN strftime(born, '%Y-%m-%dT%H:%M:%SZ') = published_at THEN born END AS published_at,
       viewcount, likecount
FROM (SELECT *, try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS born FROM {{poll_items}})
