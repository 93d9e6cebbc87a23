SELECT video_id, title, channel, viewcount, likecount, published_at
FROM {{silver_rows}}
