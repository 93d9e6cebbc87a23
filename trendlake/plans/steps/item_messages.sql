SELECT video_id, title, channel, published_at, viewcount, likecount,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS ingested_at
FROM {{poll_items}}
