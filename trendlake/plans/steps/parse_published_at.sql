SELECT video_id, published_at, published FROM {{timed_bronze}}
