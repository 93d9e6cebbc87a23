SELECT video_id, title, channel, published_at, viewcount, likecount, ingested_at
FROM {{response_items}}
